SELECT log_id,
    min(log_id) OVER (PARTITION BY machine_id, date_intervention, technicien, cout_pieces, observations) AS original_id,
    machine_id, date_intervention, cout_pieces
FROM maintenance_log
QUALIFY log_id > original_id
