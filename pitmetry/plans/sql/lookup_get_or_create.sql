WITH mentions AS (
    SELECT 'brand' AS kind, brand_name AS name, batch_id, brand_country AS country
    FROM fleet_batches
    WHERE length(brand_name) <= 100 AND coalesce(length(brand_country), 0) <= 50
    UNION ALL BY NAME
    SELECT 'site' AS kind, site_name AS name, batch_id, site_type, elevation AS elevation_base
    FROM fleet_batches
    WHERE length(site_name) <= 100 AND coalesce(site_type IN ('Surface', 'Souterrain'), true)
),
firsts AS (SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY batch_id) = 1),
stored AS (
    SELECT 'brand' AS kind, name, brand_id AS lookup_id, country FROM brands
    UNION ALL BY NAME
    SELECT 'site' AS kind, name, localisation_id AS lookup_id, type AS site_type, elevation_base FROM localisations
)
SELECT kind, name, lookup_id, false AS created, country, site_type, elevation_base
FROM stored
SEMI JOIN firsts USING (kind, name)
QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY lookup_id) = 1
UNION ALL
SELECT kind, name,
    (SELECT greatest(max(lookup_id), 0) FROM stored WHERE stored.kind = firsts.kind)
        + row_number() OVER (PARTITION BY kind ORDER BY batch_id),
    true, country, site_type, elevation_base
FROM firsts
ANTI JOIN stored USING (kind, name)
