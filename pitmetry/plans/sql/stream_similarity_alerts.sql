WITH queries AS (
    SELECT delivery_id AS id, machine_id, [
        coalesce(vibration_rms_mm_s, 0)::DOUBLE / 10,
        coalesce(amperage, 0)::DOUBLE / 300,
        coalesce(oil_temp_c, 0)::DOUBLE / 150,
        coalesce(cycle_speed_s, 0)::DOUBLE / 50,
        coalesce(fuel_consumption_lh, 0)::DOUBLE / 100
    ] AS vector
    FROM {{valid_messages}}
),
library AS {{signatures}}
SELECT q.id AS delivery_id, q.machine_id, signature_id, score,
    s.alert_label AS fault_label, s.machine_id AS source_machine_id
FROM queries q
JOIN {{best_matches}} m ON m.id = q.id AND score >= 0.98
JOIN library s ON s.id = signature_id
