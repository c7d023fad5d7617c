SELECT * FROM {{vectors}} WHERE alert_label <> 'Normal' ORDER BY id LIMIT 500
