WITH checked AS (
    SELECT *,
        CASE
            WHEN coalesce(name, '') = '' THEN 'missing_name'
            WHEN length(name) > 100 OR length(support_contact) > 100 OR length(country) > 50 THEN 'too_long'
        END AS flaw
    FROM {{requests}}
    WHERE route = 'add_brand'
),
decided AS (
    SELECT *,
        CASE
            WHEN flaw IS NOT NULL THEN flaw
            WHEN name IN (SELECT name FROM brands) THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY name, flaw ORDER BY received_at, request_id) > 1 THEN 'duplicate'
            ELSE 'added'
        END AS outcome
    FROM checked
)
SELECT request_id, name, outcome,
    CASE WHEN outcome = 'added' THEN (SELECT greatest(max(brand_id), 0) FROM brands)
        + row_number() OVER (PARTITION BY outcome ORDER BY received_at, request_id)
    END AS brand_id
FROM decided
