SELECT date_trunc('hour', timestamp) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS readings, count(*) FILTER (alert_label <> 'Normal') AS alerts, max(timestamp) AS last_update
FROM sensor_data
WHERE timestamp IS NOT NULL
GROUP BY window_start
