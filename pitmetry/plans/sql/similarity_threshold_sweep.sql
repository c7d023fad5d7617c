WITH library AS {{signatures}},
queries AS (SELECT * FROM {{vectors}} ANTI JOIN library USING (id) WHERE alert_label IS NOT NULL),
judged AS (SELECT alert_label <> 'Normal' AS fault, score FROM queries LEFT JOIN {{best_matches}} USING (id))
SELECT threshold_bp, count(*) FILTER (NOT fault) AS normals, count(*) FILTER (fault) AS faults,
    count(*) FILTER (NOT fault AND score >= threshold_bp / 10000) AS flagged_normals,
    count(*) FILTER (fault AND score >= threshold_bp / 10000) AS flagged_faults,
    flagged_faults / nullif(faults, 0) AS fault_recall,
    flagged_normals / nullif(normals, 0) AS false_alarm_rate
FROM (VALUES (9500), (9800), (9900), (9990), (9999)) thresholds (threshold_bp)
LEFT JOIN judged ON true
GROUP BY threshold_bp
