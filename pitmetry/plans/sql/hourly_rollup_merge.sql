SELECT machine_id, date_trunc('hour', timestamp) AS hour_start,
    count(*) AS readings, count(*) FILTER (alert_label <> 'Normal') AS faults,
    min(oil_temp_c) AS min_temp, avg(oil_temp_c) AS mean_temp, max(oil_temp_c) AS max_temp,
    avg(vibration_rms_mm_s) AS mean_vibration, avg(fuel_consumption_lh) AS mean_fuel
FROM {{placed_readings}}
GROUP BY ALL
