WITH timed AS (
    SELECT *, epoch_us(lead(timestamp) OVER history) - epoch_us(timestamp) AS pause,
        CASE WHEN pause <= 120000000 THEN pause / 3600000000 ELSE 0 END AS hours
    FROM {{placed_readings}}
    JOIN machines USING (machine_id)
    WINDOW history AS (PARTITION BY machine_id ORDER BY timestamp, id)
)
SELECT localisation_id, timestamp::DATE AS reading_date, sum(hours) AS online_hours,
    sum(hours * coalesce(fuel_consumption_lh, 0)) AS litres,
    sum(hours * coalesce(fuel_consumption_lh, 0) * coalesce(idle_time_pct, 0) / 100) AS idle_litres
FROM timed
GROUP BY ALL
