SELECT fan_id, timestamp::DATE AS reading_date, count(*) AS readings,
    count(*) FILTER (vitesse_rotation_rpm = 0) AS stopped_readings,
    avg(vitesse_rotation_rpm) FILTER (vitesse_rotation_rpm > 0) AS mean_rpm,
    avg(amp_consommee) FILTER (vitesse_rotation_rpm > 0) AS mean_amps,
    min(debit_air_actuel) FILTER (vitesse_rotation_rpm > 0) AS min_flow,
    avg(debit_air_actuel) FILTER (vitesse_rotation_rpm > 0) AS mean_flow
FROM ventilation_log
WHERE fan_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
