SELECT machine_id, name AS type_name FROM machines JOIN machine_types USING (type_id)
