WITH clock AS (SELECT max(timestamp) AS present FROM sensor_data)
SELECT count(*) AS total_records, max(timestamp) AS last_update,
    count(*) FILTER (alert_label <> 'Normal' AND timestamp >= present - INTERVAL 1 HOUR) AS recent_alerts,
    (SELECT count(*) FROM machines) AS total_machines,
    count(DISTINCT machine_id) FILTER (timestamp >= present - INTERVAL 2 MINUTE) AS online_machines
FROM sensor_data, clock
