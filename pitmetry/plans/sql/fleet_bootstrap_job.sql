WITH created AS (
    SELECT brand_name AS name, min(batch_id) AS since FROM fleet_batches WHERE brand_name IS NOT NULL GROUP BY ALL
),
lots AS (
    SELECT b.* REPLACE (name AS brand_name), since
    FROM fleet_batches b, created
    WHERE b.brand_name = name
        OR (b.brand_name IS NULL AND since <= batch_id AND NOT coalesce(list_contains(excluded_brands, name), false))
)
SELECT machine_id, t.name AS type_name, brand_name, site_name, elevation, date_achat, 'Actif' AS status,
    CASE t.name
        WHEN 'Broyeur' THEN 90 WHEN 'Foreuse' THEN 88 WHEN 'Pompe' THEN 75 WHEN 'Excavatrice' THEN 92
        WHEN 'Camion' THEN 95 WHEN t.name THEN 85
    END::DECIMAL(10, 2) AS temp_threshold_max
FROM {{offers}}
LEFT JOIN machine_types t USING (type_id)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY batch_id, since) = 1
