WITH offered AS (
    SELECT
        (SELECT min(type_id) FROM machine_types WHERE name = type_name) AS type_id,
        (SELECT min(brand_id) FROM brands WHERE name = brand_name) AS brand_id,
        batch_id, temp_threshold_max, pressure_nominal_bar, avg_consumption_kwh
    FROM fleet_batches
    WHERE temp_threshold_max IS NOT NULL
),
winners AS (
    SELECT * FROM offered
    ANTI JOIN machine_configurations USING (type_id, brand_id)
    WHERE type_id IS NOT NULL AND brand_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type_id, brand_id ORDER BY batch_id) = 1
),
new_configs AS (
    SELECT *,
        (SELECT greatest(max(config_id), 0) FROM machine_configurations)
            + row_number() OVER (ORDER BY batch_id) AS config_id
    FROM winners
)
SELECT * FROM {{with_default_limits}}
