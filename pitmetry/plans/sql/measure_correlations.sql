WITH observations AS (
    SELECT id, type_id, variable, value
    FROM (
        SELECT sensor_data.* EXCLUDE (timestamp, machine_id, wear_metals_ppm, alert_label),
            (alert_label <> 'Normal')::INT AS fault, type_id
        FROM sensor_data
        JOIN machines USING (machine_id)
        WHERE type_id IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (id, type_id))))
)
SELECT a.type_id, a.variable AS variable_a, b.variable AS variable_b,
    count(a.value + b.value) AS pairs,
    CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
        AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
        THEN corr(a.value, b.value)
    END AS correlation
FROM observations a
JOIN observations b ON a.id = b.id AND a.variable < b.variable
GROUP BY ALL
