WITH queries (id, vector) AS (
    VALUES ('healthy', [2.1 / 10, 50 / 300, 60 / 150, 30 / 50, 15 / 100]),
        ('danger', [15 / 10, 300 / 300, 120 / 150, 10 / 50, 55 / 100])
),
library AS {{signatures}}
SELECT q.id AS probe, coalesce(score >= 0.98, false) AS matched, signature_id, score,
    s.alert_label AS fault_label, s.machine_id AS source_machine_id
FROM queries q
LEFT JOIN {{best_matches}} m ON m.id = q.id
LEFT JOIN library s ON s.id = signature_id
