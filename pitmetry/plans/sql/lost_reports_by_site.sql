WITH paused AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER history) AS pause_us
    FROM {{placed_readings}}
    WINDOW history AS (PARTITION BY machine_id ORDER BY timestamp, id)
)
SELECT localisation_id, timestamp::DATE AS reading_date, count(*) AS stored,
    coalesce(sum(round(pause_us / 1e7) - 1) FILTER (pause_us BETWEEN 15000000 AND 120000000), 0)::BIGINT AS lost,
    lost / (lost + stored) AS loss_rate
FROM paused
JOIN machines USING (machine_id)
GROUP BY localisation_id, reading_date
