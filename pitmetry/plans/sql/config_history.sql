WITH versions AS (
    SELECT * FROM {{config_requests}} SEMI JOIN machine_configurations USING (config_id)
    UNION ALL
    SELECT NULL, NULL, config_id, fuel_consumption_max_lh, amperage_max_a, idle_time_max_pct, temp_threshold_max,
        vibration_threshold_mm_s, vibration_acceleration_g_max, oil_pressure_min_bar, pressure_nominal_bar,
        exhaust_temp_max_c
    FROM machine_configurations
)
SELECT * EXCLUDE (received_at), row_number() OVER history - 1 AS version,
    received_at AS valid_from, lead(received_at) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY config_id ORDER BY received_at NULLS FIRST, request_id)
