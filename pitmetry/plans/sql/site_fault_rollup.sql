SELECT
    (3 - bit_count(grouping(l.type, l.name, t.name)))::INT AS level,
    l.type AS site_type, l.name AS site_name, t.name AS type_name,
    count(*) AS readings,
    count(*) FILTER (alert_label <> 'Normal') AS faults,
    count(DISTINCT machine_id) AS machines,
    count(DISTINCT machine_id) FILTER (alert_label <> 'Normal') AS faulty_machines,
    faults / readings AS fault_rate
FROM sensor_data
JOIN machines USING (machine_id)
LEFT JOIN localisations l USING (localisation_id)
LEFT JOIN machine_types t USING (type_id)
GROUP BY ROLLUP (l.type, l.name, t.name)
HAVING count(*) > 0
