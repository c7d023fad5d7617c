-- Every delivery with its decoded values and the first reason, if any, to reject it.
WITH measures (measure, ceiling) AS (
    VALUES
        ('fuel_consumption_lh', 99999999.995),
        ('amperage', 999999.99995),
        ('idle_time_pct', 999.995),
        ('vibration_rms_mm_s', 999999.99995),
        ('vibration_accel_g', 999999.99995),
        ('hours_hmr', 9999999999.995),
        ('cycle_speed_s', 99999999.995),
        ('oil_viscosity_cst', 99999999.995),
        ('silicon_ppm', 99999999.995),
        ('water_ppm', 99999999.995),
        ('tbn_value', 99999999.995),
        ('oil_temp_c', 99999999.995),
        ('oil_pressure_bar', 99999999.995),
        ('exhaust_temp_c', 99999999.995),
        ('turbo_boost_bar', 99999999.995),
        ('filter_diff_pressure_bar', 99999999.995),
        ('ambient_temp', 999.995),
        ('humidity_percent', 999.995)
),
verdicts AS (
    SELECT
        delivery_id,
        bool_or(NOT json_exists(message, measure) OR NOT json_exists(message, 'machine_id')) AS lacks_key,
        bool_or(NOT regexp_full_match(trim(message ->> measure), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS no_number,
        bool_or(abs(try_cast(message ->> measure AS DOUBLE)) >= ceiling) AS overflows
    FROM {{json_messages}}, measures
    GROUP BY delivery_id
),
decoded AS (
    SELECT
        delivery_id,
        message ->> 'machine_id' AS machine_id,
        message_time,
        try_cast(message ->> 'fuel_consumption_lh' AS DECIMAL(10, 2)) AS fuel_consumption_lh,
        try_cast(message ->> 'amperage' AS DECIMAL(10, 4)) AS amperage,
        try_cast(message ->> 'idle_time_pct' AS DECIMAL(5, 2)) AS idle_time_pct,
        try_cast(message ->> 'vibration_rms_mm_s' AS DECIMAL(10, 4)) AS vibration_rms_mm_s,
        try_cast(message ->> 'vibration_accel_g' AS DECIMAL(10, 4)) AS vibration_accel_g,
        try_cast(message ->> 'hours_hmr' AS DECIMAL(12, 2)) AS hours_hmr,
        try_cast(message ->> 'cycle_speed_s' AS DECIMAL(10, 2)) AS cycle_speed_s,
        try_cast(message ->> 'oil_viscosity_cst' AS DECIMAL(10, 2)) AS oil_viscosity_cst,
        try_cast(message ->> 'silicon_ppm' AS DECIMAL(10, 2)) AS silicon_ppm,
        try_cast(message ->> 'water_ppm' AS DECIMAL(10, 2)) AS water_ppm,
        try_cast(message ->> 'tbn_value' AS DECIMAL(10, 2)) AS tbn_value,
        try_cast(message ->> 'oil_temp_c' AS DECIMAL(10, 2)) AS oil_temp_c,
        try_cast(message ->> 'oil_pressure_bar' AS DECIMAL(10, 2)) AS oil_pressure_bar,
        try_cast(message ->> 'exhaust_temp_c' AS DECIMAL(10, 2)) AS exhaust_temp_c,
        try_cast(message ->> 'turbo_boost_bar' AS DECIMAL(10, 2)) AS turbo_boost_bar,
        try_cast(message ->> 'filter_diff_pressure_bar' AS DECIMAL(10, 2)) AS filter_diff_pressure_bar,
        try_cast(message ->> 'ambient_temp' AS DECIMAL(5, 2)) AS ambient_temp,
        try_cast(message ->> 'humidity_percent' AS DECIMAL(5, 2)) AS humidity_percent,
        CASE WHEN json_exists(message, 'alert_label') THEN message ->> 'alert_label' ELSE 'Normal' END AS alert_label
    FROM {{timed_messages}}
)
SELECT
    telemetry_messages.*,
    CASE
        WHEN lacks_key IS NULL THEN 'malformed'
        WHEN lacks_key THEN 'missing_key'
        WHEN no_number THEN 'bad_number'
        WHEN overflows THEN 'overflow'
        WHEN length(alert_label) > 100 THEN 'label_too_long'
        WHEN machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine'
    END AS reason,
    decoded.* EXCLUDE (delivery_id)
FROM telemetry_messages
LEFT JOIN verdicts USING (delivery_id)
LEFT JOIN decoded USING (delivery_id)
