WITH entries AS (
    SELECT received_at, entry.key, entry.type
    FROM {{json_messages}}, json_each(message) entry
    QUALIFY row_number() OVER (PARTITION BY delivery_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT key AS key_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS value_kind,
    count(*) AS deliveries, min(received_at) AS first_seen, max(received_at) AS last_seen,
    key IN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (id, wear_metals_ppm) FROM sensor_data)) AS expected
FROM entries
GROUP BY key, value_kind
