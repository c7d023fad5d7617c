WITH linked AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER history) AS pause,
        lag(alert_label) OVER history AS label_before
    FROM {{placed_readings}}
    JOIN machines USING (machine_id)
    WINDOW history AS (PARTITION BY machine_id ORDER BY timestamp, id)
)
SELECT type_id, brand_id, count(DISTINCT machine_id) AS machines,
    coalesce(sum(pause) FILTER (pause <= 120000000), 0) / 3600000000 AS online_hours,
    count(*) FILTER (alert_label <> 'Normal' AND NOT coalesce(pause <= 120000000 AND label_before <> 'Normal', false))
        AS onsets,
    online_hours / nullif(onsets, 0) AS hours_between_faults
FROM linked
GROUP BY type_id, brand_id
