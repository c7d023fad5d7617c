SELECT machine_id, m.status AS old_status,
    CASE WHEN count(request_id) > 0 THEN 'Actif' ELSE m.status END AS status,
    count(request_id) AS interventions
FROM machines m
LEFT JOIN {{accepted_reports}} USING (machine_id)
GROUP BY machine_id, m.status
