WITH requests AS {{requests}},
brand_requests AS (SELECT *, count(*) OVER (PARTITION BY name) AS holders FROM requests WHERE route = 'add_brand'),
machine_requests AS (
    SELECT *, count(*) OVER (PARTITION BY machine_id) AS holders FROM requests WHERE route = 'add_machine'
),
reports AS (SELECT * FROM requests WHERE route = 'add_maintenance'),
findings (record_id, column_name, rule) AS (
    SELECT request_id, 'name', 'required' FROM brand_requests WHERE coalesce(name, '') = ''
    UNION ALL SELECT request_id, 'machine_id', 'required' FROM machine_requests WHERE coalesce(machine_id, '') = ''
    UNION ALL SELECT request_id, 'type_id', 'required' FROM machine_requests WHERE type_id IS NULL
    UNION ALL SELECT request_id, 'date_intervention', 'required' FROM reports WHERE coalesce(date_intervention, '') = ''
    UNION ALL SELECT request_id, 'name', 'length' FROM brand_requests WHERE length(name) > 100
    UNION ALL SELECT request_id, 'country', 'length' FROM brand_requests WHERE length(country) > 50
    UNION ALL SELECT request_id, 'support_contact', 'length' FROM brand_requests WHERE length(support_contact) > 100
    UNION ALL SELECT request_id, 'machine_id', 'length' FROM machine_requests WHERE length(machine_id) > 50
    UNION ALL SELECT request_id, 'technicien', 'length' FROM reports WHERE length(technicien) > 100
    UNION ALL SELECT request_id, 'name', 'unique' FROM brand_requests
        WHERE name <> '' AND (holders > 1 OR name IN (SELECT name FROM brands))
    UNION ALL SELECT request_id, 'machine_id', 'unique' FROM machine_requests
        WHERE machine_id <> '' AND (holders > 1 OR machine_id IN (SELECT machine_id FROM machines))
)
SELECT 'change_requests' AS source, * FROM findings
UNION ALL
SELECT 'fleet_batches', batch_id, 'site_type', 'allowed'
FROM fleet_batches
WHERE site_type NOT IN ('Surface', 'Souterrain')
