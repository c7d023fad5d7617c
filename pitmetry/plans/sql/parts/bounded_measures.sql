-- Each reading of a known machine once per alert limit, with the measured value and the bound.
SELECT id, machine_id, timestamp, alert_label, type_id, brand_id, unnest([
    {'measure': 'fuel_consumption_lh', 'side': 'max',
        'measured': fuel_consumption_lh, 'bound': fuel_consumption_max_lh},
    {'measure': 'amperage', 'side': 'max',
        'measured': amperage, 'bound': amperage_max_a},
    {'measure': 'idle_time_pct', 'side': 'max',
        'measured': idle_time_pct, 'bound': idle_time_max_pct},
    {'measure': 'oil_temp_c', 'side': 'max',
        'measured': oil_temp_c, 'bound': temp_max},
    {'measure': 'vibration_rms_mm_s', 'side': 'max',
        'measured': vibration_rms_mm_s, 'bound': vibration_threshold_mm_s},
    {'measure': 'vibration_accel_g', 'side': 'max',
        'measured': vibration_accel_g, 'bound': vibration_acceleration_g_max},
    {'measure': 'oil_viscosity_cst', 'side': 'max',
        'measured': oil_viscosity_cst, 'bound': oil_viscosity_max_cst},
    {'measure': 'silicon_ppm', 'side': 'max',
        'measured': silicon_ppm, 'bound': silicon_ppm_max},
    {'measure': 'water_ppm', 'side': 'max',
        'measured': water_ppm, 'bound': water_ppm_max},
    {'measure': 'exhaust_temp_c', 'side': 'max',
        'measured': exhaust_temp_c, 'bound': exhaust_temp_max_c},
    {'measure': 'turbo_boost_bar', 'side': 'max',
        'measured': turbo_boost_bar, 'bound': turbo_pressure_max_bar},
    {'measure': 'filter_diff_pressure_bar', 'side': 'max',
        'measured': filter_diff_pressure_bar, 'bound': filter_diff_pressure_max_bar},
    {'measure': 'oil_viscosity_cst', 'side': 'min',
        'measured': oil_viscosity_cst, 'bound': oil_viscosity_min_cst},
    {'measure': 'tbn_value', 'side': 'min',
        'measured': tbn_value, 'bound': tbn_min},
    {'measure': 'oil_pressure_bar', 'side': 'min',
        'measured': oil_pressure_bar, 'bound': oil_pressure_min_bar}
], recursive := true)
FROM sensor_data
JOIN {{configured_machines}} USING (machine_id)
