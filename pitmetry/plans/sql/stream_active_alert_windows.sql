SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(back) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    machine_id, alert_label, count(*) AS alerts, max(timestamp) AS last_time
FROM sensor_data, (VALUES (0), (5), (10)) slides (back)
WHERE alert_label <> 'Normal' AND timestamp IS NOT NULL
GROUP BY window_start, machine_id, alert_label
