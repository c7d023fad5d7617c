SELECT * FROM {{requests}}
WHERE route = 'add_maintenance'
    AND regexp_full_match(date_intervention, '\d{4}-\d\d-\d\d')
    AND try_cast(date_intervention AS DATE) >= DATE '0001-01-01'
    AND (machine_id IS NULL OR machine_id IN (SELECT machine_id FROM machines))
    AND coalesce(length(technicien), 0) <= 100
    AND coalesce(abs(round(cout, 2)), 0) < 100000000
