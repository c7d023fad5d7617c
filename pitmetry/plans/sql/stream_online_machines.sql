SELECT time_bucket(INTERVAL 2 MINUTE, timestamp) AS window_start, window_start + INTERVAL 2 MINUTE AS window_end,
    count(DISTINCT machine_id) AS online_machines
FROM {{placed_readings}}
GROUP BY window_start
