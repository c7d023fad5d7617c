SELECT panel, id, timestamp AS time, machine_id AS metric,
    CASE panel
        WHEN 'oil_temp' THEN oil_temp_c WHEN 'vibration' THEN vibration_rms_mm_s ELSE fuel_consumption_lh
    END::DOUBLE AS value,
    row_number() OVER (PARTITION BY panel, machine_id ORDER BY timestamp, id) AS point_no
FROM sensor_data, (VALUES ('oil_temp'), ('vibration'), ('fuel')) panels (panel)
WHERE timestamp BETWEEN TIMESTAMPTZ '2025-03-29 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
