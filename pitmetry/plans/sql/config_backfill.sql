WITH settings (name, heat, pressure, consumption) AS (
    VALUES ('Broyeur', 90, 160, 38), ('Foreuse', 88, 210, 15), ('Pompe', 75, 12, 22),
        ('Excavatrice', 92, 320, 28), ('Camion', 95, 35, 48)
),
new_configs AS (
    SELECT type_id, brand_id,
        (SELECT greatest(max(config_id), 0) FROM machine_configurations)
            + row_number() OVER (ORDER BY type_id NULLS FIRST, brand_id NULLS FIRST) AS config_id,
        coalesce(heat, 85) AS temp_threshold_max,
        coalesce(pressure, 100) AS pressure_nominal_bar,
        coalesce(consumption, 22) AS avg_consumption_kwh
    FROM (SELECT DISTINCT type_id, brand_id FROM machines ANTI JOIN machine_configurations USING (type_id, brand_id))
    LEFT JOIN machine_types USING (type_id)
    LEFT JOIN settings USING (name)
)
SELECT * FROM {{with_default_limits}}
