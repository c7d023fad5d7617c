WITH judged AS (
    SELECT type_id, brand_id, alert_label <> 'Normal' AS fault, id IN (SELECT id FROM {{breaches}}) AS alarm
    FROM sensor_data
    JOIN machines USING (machine_id)
    WHERE alert_label IS NOT NULL
)
SELECT type_id, brand_id,
    count(*) FILTER (fault AND alarm) AS hits,
    count(*) FILTER (fault AND NOT alarm) AS misses,
    count(*) FILTER (NOT fault AND alarm) AS false_alarms,
    count(*) FILTER (NOT fault AND NOT alarm) AS quiet,
    hits / nullif(hits + false_alarms, 0) AS alarm_precision,
    hits / nullif(hits + misses, 0) AS fault_recall
FROM judged
GROUP BY type_id, brand_id
