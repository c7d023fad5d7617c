WITH history AS (
    SELECT machine_id, oil_temp_c, vibration_rms_mm_s, false AS is_new FROM sensor_data
    UNION ALL
    SELECT machine_id, oil_temp_c, vibration_rms_mm_s, true FROM {{valid_messages}}
)
SELECT type_id, brand_id, t.name AS type_name, coalesce(b.name, '') AS brand_name,
    count(*) AS total_releves, count(*) FILTER (is_new) AS new_releves,
    avg(oil_temp_c) AS temp_moyenne, avg(vibration_rms_mm_s) AS vibration_moyenne
FROM history
JOIN machines USING (machine_id)
JOIN machine_types t USING (type_id)
LEFT JOIN brands b USING (brand_id)
GROUP BY ALL
