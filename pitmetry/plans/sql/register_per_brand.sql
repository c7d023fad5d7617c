WITH lots AS (
    SELECT b.* REPLACE (name AS brand_name), brand_id
    FROM fleet_batches b, brands
    WHERE b.brand_name IS NULL AND NOT coalesce(list_contains(excluded_brands, name), false)
)
SELECT machine_id, batch_id, type_id, brand_id,
    (SELECT min(localisation_id) FROM localisations WHERE name = site_name) AS localisation_id,
    elevation AS niveau_elevation_machine, date_achat, 'Actif' AS status
FROM {{offers}}
ANTI JOIN machines USING (machine_id)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY batch_id, brand_id) = 1
