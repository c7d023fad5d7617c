-- Means are taken in hundredths with one division of whole numbers, which leaves a tie exact.
SELECT machine_id, count(*) AS total_records,
    coalesce(round((sum(oil_temp_c) * 100)::HUGEINT / count(oil_temp_c)) / 100, 0) AS avg_temp,
    coalesce(max(oil_temp_c), 0)::DOUBLE AS max_temp,
    coalesce(round((sum(vibration_rms_mm_s) * 10000)::HUGEINT / (100 * count(vibration_rms_mm_s))) / 100, 0) AS avg_vib,
    coalesce(max(vibration_rms_mm_s), 0)::DOUBLE AS max_vib,
    coalesce(round((sum(fuel_consumption_lh) * 100)::HUGEINT / count(fuel_consumption_lh)) / 100, 0) AS avg_fuel,
    count(*) FILTER (alert_label <> 'Normal') AS alerts_count
FROM sensor_data
WHERE machine_id IS NOT NULL
GROUP BY ALL
