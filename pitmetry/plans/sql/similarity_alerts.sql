WITH queries AS {{vectors}},
library AS {{signatures}}
SELECT q.id, q.machine_id, score IS NOT NULL AS matched, signature_id, score,
    s.alert_label AS fault_label, s.machine_id AS source_machine_id, strftime(s.timestamp, '%Y-%m-%d') AS fault_date,
    round(score::DECIMAL(10, 9) * 100, 2) || '%' AS score_text
FROM queries q
LEFT JOIN {{best_matches}} m ON m.id = q.id AND score >= 0.98
LEFT JOIN library s ON s.id = signature_id
