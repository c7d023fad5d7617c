WITH judged AS (
    SELECT id, machine_id, timestamp, oil_temp_c,
        CASE WHEN request_id IS NULL THEN m.temp_max ELSE coalesce(r."temp", 85) END::DECIMAL(10, 2) AS temp_max,
        request_id
    FROM {{placed_readings}}
    JOIN {{configured_machines}} m USING (machine_id)
    LEFT JOIN {{config_requests}} r ON r.config_id = m.config_id AND r.received_at <= timestamp
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT * FROM judged WHERE oil_temp_c > temp_max
