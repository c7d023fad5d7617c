SELECT c.* REPLACE (
        if(request_id IS NULL, fuel_consumption_max_lh, "fuel") AS fuel_consumption_max_lh,
        if(request_id IS NULL, amperage_max_a, "amp") AS amperage_max_a,
        if(request_id IS NULL, idle_time_max_pct, "idle") AS idle_time_max_pct,
        if(request_id IS NULL, temp_threshold_max, "temp") AS temp_threshold_max,
        if(request_id IS NULL, vibration_threshold_mm_s, "vib_v") AS vibration_threshold_mm_s,
        if(request_id IS NULL, vibration_acceleration_g_max, "vib_a") AS vibration_acceleration_g_max,
        if(request_id IS NULL, oil_pressure_min_bar, "oil_p") AS oil_pressure_min_bar,
        if(request_id IS NULL, pressure_nominal_bar, "sys_p") AS pressure_nominal_bar,
        if(request_id IS NULL, exhaust_temp_max_c, "exhaust") AS exhaust_temp_max_c
    ),
    request_id
FROM machine_configurations c
LEFT JOIN {{config_requests}} USING (config_id)
QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY received_at DESC, request_id DESC) = 1
