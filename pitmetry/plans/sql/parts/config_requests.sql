-- The requests that change limits and aren't void, with their rounded values.
SELECT request_id, received_at, config_id,
    fuel::DECIMAL(10, 2) AS fuel, amp::DECIMAL(10, 2) AS amp, idle::DECIMAL(5, 2) AS idle,
    "temp"::DECIMAL(10, 2) AS "temp", vib_v::DECIMAL(10, 2) AS vib_v, vib_a::DECIMAL(10, 2) AS vib_a,
    oil_p::DECIMAL(10, 2) AS oil_p, sys_p::DECIMAL(10, 2) AS sys_p, exhaust::DECIMAL(10, 2) AS exhaust
FROM (SELECT request_id, received_at, config_id, limits.* FROM {{requests}} WHERE route = 'update_config')
WHERE coalesce(abs(idle), 0) < 999.995
    AND greatest(0, abs(fuel), abs(amp), abs("temp"), abs(vib_v), abs(vib_a), abs(oil_p), abs(sys_p), abs(exhaust))
        < 99999999.995
