WITH measures AS (
    SELECT id, alert_label,
        coalesce(COLUMNS(['vibration_rms_mm_s', 'amperage', 'oil_temp_c', 'cycle_speed_s', 'fuel_consumption_lh']), 0)
    FROM sensor_data
),
queries AS (
    SELECT id, alert_label, [
        coalesce((vibration_rms_mm_s - avg(vibration_rms_mm_s) OVER ())
            / nullif(stddev_samp(vibration_rms_mm_s) OVER (), 0), 0),
        coalesce((amperage - avg(amperage) OVER ())
            / nullif(stddev_samp(amperage) OVER (), 0), 0),
        coalesce((oil_temp_c - avg(oil_temp_c) OVER ())
            / nullif(stddev_samp(oil_temp_c) OVER (), 0), 0),
        coalesce((cycle_speed_s - avg(cycle_speed_s) OVER ())
            / nullif(stddev_samp(cycle_speed_s) OVER (), 0), 0),
        coalesce((fuel_consumption_lh - avg(fuel_consumption_lh) OVER ())
            / nullif(stddev_samp(fuel_consumption_lh) OVER (), 0), 0)
    ] AS vector
    FROM measures
),
library AS (SELECT * FROM queries WHERE alert_label <> 'Normal' ORDER BY id LIMIT 500)
SELECT m.id, signature_id, s.alert_label AS fault_label, score
FROM {{best_matches}} m
JOIN library s ON s.id = signature_id
WHERE score >= 0.98
