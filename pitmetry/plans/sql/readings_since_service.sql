SELECT id, s.machine_id, alert_label, log_id, date_intervention AS service_date,
    (timestamp::DATE - date_intervention)::INT AS days_since
FROM sensor_data s
LEFT JOIN maintenance_log m ON m.machine_id = s.machine_id AND date_intervention < timestamp::DATE
QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_intervention DESC, log_id DESC) = 1
