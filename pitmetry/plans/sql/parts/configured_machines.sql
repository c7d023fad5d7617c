-- Every machine with the oldest configuration of its model, and the oil temperature limit in force.
SELECT *, coalesce(temp_threshold_max, 85)::DECIMAL(10, 2) AS temp_max
FROM machines
LEFT JOIN (
    SELECT * FROM machine_configurations
    QUALIFY row_number() OVER (PARTITION BY type_id, brand_id ORDER BY config_id) = 1
) USING (type_id, brand_id)
