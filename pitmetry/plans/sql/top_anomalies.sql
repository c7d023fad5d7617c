SELECT (row_number() OVER (ORDER BY nombre_alertes DESC, machine_id NULLS LAST, alert_label))::INT AS rank_no, *
FROM {{anomaly_counts}}
QUALIFY rank_no <= 10
