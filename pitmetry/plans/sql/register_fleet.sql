WITH lots AS (SELECT * FROM fleet_batches WHERE brand_name IS NOT NULL)
SELECT *, NULL::BIGINT AS batch_id FROM machines
UNION ALL
SELECT machine_id, type_id,
    (SELECT min(brand_id) FROM brands WHERE name = brand_name),
    (SELECT min(localisation_id) FROM localisations WHERE name = site_name),
    elevation, date_achat, 0, 0::DECIMAL(12, 2), 'Actif', batch_id
FROM {{offers}}
ANTI JOIN machines USING (machine_id)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY batch_id) = 1
