-- Every reading with its signature vector.
SELECT id, machine_id, alert_label, timestamp, [
    coalesce(vibration_rms_mm_s, 0)::DOUBLE / 10,
    coalesce(amperage, 0)::DOUBLE / 300,
    coalesce(oil_temp_c, 0)::DOUBLE / 150,
    coalesce(cycle_speed_s, 0)::DOUBLE / 50,
    coalesce(fuel_consumption_lh, 0)::DOUBLE / 100
] AS vector
FROM sensor_data
