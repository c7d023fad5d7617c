SELECT * FROM sensor_data WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL
