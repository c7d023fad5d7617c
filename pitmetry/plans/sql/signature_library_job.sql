SELECT id AS signature_id, machine_id, alert_label,
    replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS time_text,
    vector[1] AS v_vibration, vector[2] AS v_amperage, vector[3] AS v_oil_temp, vector[4] AS v_cycle,
    vector[5] AS v_fuel
FROM {{signatures}}
