SELECT type_id, brand_id, count(*) AS total_releves,
    avg(oil_temp_c) AS temp_moyenne, avg(vibration_rms_mm_s) AS vibration_moyenne, max(timestamp) AS last_update
FROM sensor_data
JOIN machines USING (machine_id)
GROUP BY ALL
