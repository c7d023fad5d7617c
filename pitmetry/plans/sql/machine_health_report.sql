WITH telemetry AS (
    SELECT machine_id, count(*) AS readings, count(nullif(alert_label, 'Normal')) AS faults, max(timestamp) AS last_seen
    FROM sensor_data
    GROUP BY ALL
),
top_faults AS (
    SELECT machine_id, first(alert_label ORDER BY nombre_alertes DESC, alert_label) AS top_fault
    FROM {{anomaly_counts}}
    GROUP BY ALL
),
upkeep AS (
    SELECT machine_id, count(*) AS interventions, max(date_intervention) AS last_service, sum(cout_pieces) AS cost
    FROM maintenance_log
    GROUP BY ALL
)
SELECT machine_id, status, coalesce(readings, 0) AS readings, coalesce(faults, 0) AS faults, last_seen,
    coalesce(last_seen >= (SELECT max(timestamp) FROM sensor_data) - INTERVAL 2 MINUTE, false) AS online,
    top_fault, coalesce(interventions, 0) AS interventions, last_service,
    coalesce(cost, 0)::DECIMAL(28, 2) AS total_cost
FROM machines
LEFT JOIN telemetry USING (machine_id)
LEFT JOIN top_faults USING (machine_id)
LEFT JOIN upkeep USING (machine_id)
