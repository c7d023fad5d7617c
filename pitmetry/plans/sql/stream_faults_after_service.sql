SELECT request_id, machine_id, received_at, count(*) AS faults,
    first(id ORDER BY timestamp, id) AS first_fault_id, min(timestamp) AS first_fault_at,
    first(alert_label ORDER BY timestamp, id) AS first_label
FROM {{requests}}
JOIN sensor_data USING (machine_id)
WHERE route = 'add_maintenance' AND alert_label <> 'Normal'
    AND timestamp > received_at AND timestamp <= received_at + INTERVAL 24 HOUR
GROUP BY ALL
