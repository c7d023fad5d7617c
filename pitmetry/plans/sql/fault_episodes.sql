WITH marked AS (
    SELECT *, row_number() OVER history AS position,
        CASE WHEN alert_label = lag(alert_label) OVER history
            AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER history) <= 120000000 THEN 0 ELSE 1
        END AS opens
    FROM {{placed_readings}}
    WINDOW history AS (PARTITION BY machine_id ORDER BY timestamp, id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY machine_id ORDER BY position) AS run FROM marked)
SELECT arg_min(id, position) AS first_id, machine_id, alert_label,
    min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
    max(oil_temp_c) AS peak_temp, max(vibration_rms_mm_s) AS peak_vibration,
    lag(alert_label) OVER (PARTITION BY machine_id ORDER BY run) AS previous_label
FROM numbered
WHERE alert_label <> 'Normal'
GROUP BY machine_id, run, alert_label
