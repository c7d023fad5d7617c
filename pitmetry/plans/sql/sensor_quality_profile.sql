WITH observations AS (
    SELECT machine_id, measure, value
    FROM sensor_data UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(* EXCLUDE (id, timestamp, machine_id, wear_metals_ppm, alert_label)))
    )
)
SELECT type_id, measure, count(*) AS readings,
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value = 0) AS zero_values,
    min(nullif(value, 0))::DOUBLE AS min_value, max(nullif(value, 0))::DOUBLE AS max_value,
    avg(nullif(value, 0)) AS mean_value,
    count(DISTINCT machine_id) - count(DISTINCT machine_id) FILTER (value IS NOT NULL) AS dead_machines
FROM observations
LEFT JOIN machines USING (machine_id)
GROUP BY ALL
