SELECT machine_id, id AS reading_id,
    replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS time_text,
    coalesce(oil_temp_c, 0)::DOUBLE AS "temp", coalesce(cycle_speed_s, 0)::DOUBLE AS speed, status,
    coalesce(nullif(alert_label, ''), 'Normal') AS alert_label, temp_max::DOUBLE AS temp_max
FROM sensor_data
JOIN {{configured_machines}} USING (machine_id)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC NULLS FIRST, id DESC) = 1
