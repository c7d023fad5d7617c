SELECT id, machine_id, timestamp, oil_temp_c,
    lag(oil_temp_c) OVER (PARTITION BY machine_id ORDER BY timestamp, id) AS previous_temp, temp_max
FROM {{placed_readings}}
JOIN {{configured_machines}} USING (machine_id)
WHERE oil_temp_c IS NOT NULL
QUALIFY oil_temp_c > temp_max AND NOT coalesce(previous_temp > temp_max, false)
