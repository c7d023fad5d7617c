SELECT config_id, (row_number() OVER (ORDER BY t.name, b.name, config_id))::INT AS rank_no,
    t.name AS type_name, b.name AS brand_name,
    coalesce(fuel_consumption_max_lh, 0)::DOUBLE AS perf_fuel,
    coalesce(amperage_max_a, 0)::DOUBLE AS perf_amp,
    coalesce(idle_time_max_pct, 0)::DOUBLE AS perf_idle,
    coalesce(temp_threshold_max, 0)::DOUBLE AS mech_temp,
    coalesce(vibration_threshold_mm_s, 0)::DOUBLE AS mech_vib_v,
    coalesce(vibration_acceleration_g_max, 0)::DOUBLE AS mech_vib_a,
    coalesce(cycle_time_nominal_s, 0)::DOUBLE AS mech_cycle,
    coalesce(oil_viscosity_min_cst, 0)::DOUBLE AS fluid_visc_min,
    coalesce(oil_viscosity_max_cst, 0)::DOUBLE AS fluid_visc_max,
    coalesce(silicon_ppm_max, 0)::DOUBLE AS fluid_si,
    coalesce(water_ppm_max, 0)::DOUBLE AS fluid_water,
    coalesce(tbn_min, 0)::DOUBLE AS fluid_tbn,
    coalesce(oil_pressure_min_bar, 0)::DOUBLE AS thermal_oil_p,
    coalesce(pressure_nominal_bar, 0)::DOUBLE AS thermal_sys_p,
    coalesce(exhaust_temp_max_c, 0)::DOUBLE AS thermal_exhaust,
    coalesce(turbo_pressure_max_bar, 0)::DOUBLE AS thermal_turbo,
    coalesce(filter_diff_pressure_max_bar, 0)::DOUBLE AS thermal_filter
FROM machine_configurations
JOIN machine_types t USING (type_id)
JOIN brands b USING (brand_id)
