SELECT DISTINCT type_id, brand_id FROM machines ANTI JOIN machine_configurations USING (type_id, brand_id)
