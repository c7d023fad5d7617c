SELECT machine_id, count(*) AS readings, count(*) FILTER (is_new) AS new_readings,
    count(*) FILTER (alert_label <> 'Normal') AS faults, count(*) FILTER (oil_temp_c > temp_max) AS overheats,
    max(timestamp) FILTER (alert_label <> 'Normal' OR oil_temp_c > temp_max) AS last_alert_at
FROM (
    SELECT machine_id, timestamp, oil_temp_c, alert_label, false AS is_new FROM sensor_data
    UNION ALL SELECT machine_id, received_at, oil_temp_c, alert_label, true FROM {{valid_messages}}
)
JOIN {{configured_machines}} USING (machine_id)
GROUP BY machine_id
