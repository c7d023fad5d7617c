SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY name, lookup_id))::INT AS rank_no
FROM (
    SELECT 'site' AS kind, localisation_id AS lookup_id, name, type AS site_type FROM localisations
    UNION ALL
    SELECT 'brand', brand_id, name, NULL FROM brands
    UNION ALL
    SELECT 'type', type_id, name, NULL FROM machine_types
)
