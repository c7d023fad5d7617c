SELECT request_id,
    (SELECT greatest(max(log_id), 0) FROM maintenance_log)
        + row_number() OVER (ORDER BY received_at, request_id) AS log_id,
    machine_id, try_cast(date_intervention AS DATE) AS date_intervention, technicien,
    try_cast(round(cout, 2) AS DECIMAL(10, 2)) AS cout_pieces, observations,
    CASE WHEN machine_id IS NOT NULL THEN 'Actif' END AS machine_status
FROM {{accepted_reports}}
