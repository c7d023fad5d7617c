SELECT id, machine_id, timestamp,
    lag(hours_hmr) OVER (PARTITION BY machine_id ORDER BY timestamp, id) AS hours_before,
    hours_hmr AS hours_after
FROM {{placed_readings}}
WHERE hours_hmr > 0
QUALIFY hours_before - hours_after >= 1
