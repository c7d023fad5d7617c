SELECT machine_id, alert_label, count(*) AS nombre_alertes
FROM sensor_data
WHERE alert_label <> 'Normal'
GROUP BY ALL
