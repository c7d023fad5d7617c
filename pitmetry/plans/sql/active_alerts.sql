SELECT id, machine_id, alert_label
FROM sensor_data
WHERE alert_label <> 'Normal' AND timestamp >= (SELECT max(timestamp) FROM sensor_data) - INTERVAL 15 MINUTE
