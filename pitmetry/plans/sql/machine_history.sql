SELECT * EXCLUDE (machine_id, wear_metals_ppm) FROM sensor_data WHERE machine_id = 'VOR-BR0-001'
