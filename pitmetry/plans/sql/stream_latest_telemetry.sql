SELECT machine_id, delivery_id, received_at,
    coalesce(oil_temp_c, 0)::DOUBLE AS "temp", coalesce(cycle_speed_s, 0)::DOUBLE AS speed, status,
    coalesce(nullif(alert_label, ''), 'Normal') AS alert_label, temp_max::DOUBLE AS temp_max
FROM {{valid_messages}}
JOIN {{configured_machines}} USING (machine_id)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY received_at DESC, delivery_id DESC) = 1
