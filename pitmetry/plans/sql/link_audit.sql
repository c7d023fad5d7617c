WITH links (child_table, column_name, child_keys) AS (
    SELECT 'sensor_data', 'machine_id', list(machine_id::VARCHAR) FROM sensor_data
    UNION ALL SELECT 'maintenance_log', 'machine_id', list(machine_id::VARCHAR) FROM maintenance_log
    UNION ALL SELECT 'maintenance_plan', 'machine_id', list(machine_id::VARCHAR) FROM maintenance_plan
    UNION ALL SELECT 'change_requests', 'machine_id', list(machine_id::VARCHAR) FROM change_requests
        WHERE route = 'add_maintenance'
    UNION ALL SELECT 'machines', 'type_id', list(type_id::VARCHAR) FROM machines
    UNION ALL SELECT 'machine_configurations', 'type_id', list(type_id::VARCHAR) FROM machine_configurations
    UNION ALL SELECT 'change_requests', 'type_id', list(type_id::VARCHAR) FROM change_requests
    UNION ALL SELECT 'machines', 'brand_id', list(brand_id::VARCHAR) FROM machines
    UNION ALL SELECT 'machine_configurations', 'brand_id', list(brand_id::VARCHAR) FROM machine_configurations
    UNION ALL SELECT 'change_requests', 'brand_id', list(brand_id::VARCHAR) FROM change_requests
    UNION ALL SELECT 'machines', 'localisation_id', list(localisation_id::VARCHAR) FROM machines
    UNION ALL SELECT 'change_requests', 'localisation_id', list(localisation_id::VARCHAR) FROM change_requests
    UNION ALL SELECT 'change_requests', 'config_id', list(config_id::VARCHAR) FROM change_requests
),
children AS (SELECT child_table, column_name, unnest(child_keys) AS key FROM links),
parents (column_name, key) AS (
    SELECT 'machine_id', machine_id FROM machines
    UNION ALL SELECT 'type_id', type_id::VARCHAR FROM machine_types
    UNION ALL SELECT 'brand_id', brand_id::VARCHAR FROM brands
    UNION ALL SELECT 'localisation_id', localisation_id::VARCHAR FROM localisations
    UNION ALL SELECT 'config_id', config_id::VARCHAR FROM machine_configurations
),
verdicts AS (
    SELECT child_table, c.column_name,
        CASE WHEN c.key IS NULL THEN 'null' WHEN p.key IS NULL THEN 'orphan' ELSE 'matched' END AS verdict
    FROM children c
    LEFT JOIN parents p ON p.column_name = c.column_name AND p.key = c.key
    UNION ALL
    SELECT child_table, column_name, 'unused'
    FROM (SELECT child_table, column_name, key FROM links JOIN parents USING (column_name) EXCEPT FROM children)
)
SELECT child_table, column_name,
    count(*) FILTER (verdict = 'null') AS null_rows,
    count(*) FILTER (verdict = 'matched') AS matched_rows,
    count(*) FILTER (verdict = 'orphan') AS orphan_rows,
    count(*) FILTER (verdict = 'unused') AS unused_parents
FROM links
LEFT JOIN verdicts USING (child_table, column_name)
GROUP BY ALL
