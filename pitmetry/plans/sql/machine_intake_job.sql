SELECT *, NULL::BIGINT AS request_id FROM machines
UNION ALL
SELECT machine_id, type_id, brand_id, localisation_id, niveau_elevation_machine, try_cast(date_achat AS DATE),
    0, 0::DECIMAL(12, 2), 'Actif', request_id
FROM {{requests}}
WHERE route = 'add_machine'
    AND length(machine_id) BETWEEN 1 AND 50
    AND type_id IN (SELECT type_id FROM machine_types)
    AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM brands))
    AND (localisation_id IS NULL OR localisation_id IN (SELECT localisation_id FROM localisations))
    AND (date_achat IS NULL
        OR (regexp_full_match(date_achat, '\d{4}-\d\d-\d\d') AND try_cast(date_achat AS DATE) >= DATE '0001-01-01'))
    AND machine_id NOT IN (SELECT machine_id FROM machines)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY received_at, request_id) = 1
