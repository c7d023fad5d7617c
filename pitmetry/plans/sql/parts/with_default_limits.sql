-- The rows of "new_configs" with the values that a new configuration takes by default.
SELECT
    * EXCLUDE (temp_threshold_max, pressure_nominal_bar, avg_consumption_kwh),
    NULL::DECIMAL(10, 2) AS fuel_consumption_max_lh,
    NULL::DECIMAL(10, 2) AS amperage_max_a,
    15::DECIMAL(5, 2) AS idle_time_max_pct,
    temp_threshold_max::DECIMAL(10, 2) AS temp_threshold_max,
    5::DECIMAL(10, 2) AS vibration_threshold_mm_s,
    2::DECIMAL(10, 2) AS vibration_acceleration_g_max,
    NULL::DECIMAL(10, 2) AS cycle_time_nominal_s,
    NULL::DECIMAL(10, 2) AS oil_viscosity_min_cst,
    NULL::DECIMAL(10, 2) AS oil_viscosity_max_cst,
    20::DECIMAL(10, 2) AS silicon_ppm_max,
    500::DECIMAL(10, 2) AS water_ppm_max,
    6::DECIMAL(10, 2) AS tbn_min,
    3.5::DECIMAL(10, 2) AS oil_pressure_min_bar,
    pressure_nominal_bar::DECIMAL(10, 2) AS pressure_nominal_bar,
    650::DECIMAL(10, 2) AS exhaust_temp_max_c,
    2.5::DECIMAL(10, 2) AS turbo_pressure_max_bar,
    1.5::DECIMAL(10, 2) AS filter_diff_pressure_max_bar,
    avg_consumption_kwh::DECIMAL(10, 2) AS avg_consumption_kwh
FROM new_configs
