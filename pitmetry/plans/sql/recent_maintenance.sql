SELECT log_id, (row_number() OVER (ORDER BY date_intervention DESC, log_id DESC))::INT AS rank_no, machine_id,
    strftime(date_intervention, '%Y-%m-%d') AS date_text, technicien, coalesce(cout_pieces, 0)::DOUBLE AS cout,
    observations
FROM maintenance_log
QUALIFY rank_no <= 20
