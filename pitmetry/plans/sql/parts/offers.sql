-- The numbered machines that the rows of "lots" offer.
SELECT
    upper(left(brand_name, 3)) || '-' || tag || '-' || printf('%03d', number) AS machine_id,
    (SELECT min(type_id) FROM machine_types WHERE name = type_name) AS type_id,
    *
FROM (SELECT *, unnest(range(1, quantity::BIGINT + 1)) AS number FROM lots WHERE tag IS NOT NULL)
