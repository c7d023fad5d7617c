SELECT 'anomalies' AS result, * FROM {{anomaly_counts}}
UNION ALL BY NAME
SELECT 'models' AS result, type_id, brand_id,
    avg(oil_temp_c) AS temp_moyenne, avg(vibration_rms_mm_s) AS vibration_moyenne, count(*) AS total_releves
FROM sensor_data
JOIN machines USING (machine_id)
GROUP BY ALL
