SELECT id, machine_id, timestamp,
    count(*) OVER recent AS window_readings,
    count(nullif(alert_label, 'Normal')) OVER recent AS window_faults,
    avg(oil_temp_c) OVER recent AS mean_temp,
    avg(vibration_rms_mm_s) OVER recent AS mean_vibration
FROM {{placed_readings}}
WINDOW recent AS (PARTITION BY machine_id ORDER BY epoch_us(timestamp) RANGE 900000000 PRECEDING)
