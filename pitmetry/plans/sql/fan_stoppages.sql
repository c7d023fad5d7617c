WITH numbered AS (
    SELECT *, row_number() OVER history AS position, count(*) FILTER (vitesse_rotation_rpm <> 0) OVER history AS run
    FROM ventilation_log
    WHERE fan_id IS NOT NULL AND timestamp IS NOT NULL AND vitesse_rotation_rpm IS NOT NULL
    WINDOW history AS (PARTITION BY fan_id ORDER BY timestamp, log_id)
)
SELECT fan_id, arg_min(log_id, position) AS first_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS readings
FROM numbered
WHERE vitesse_rotation_rpm = 0
GROUP BY fan_id, run
