SELECT * EXCLUDE (received_at, body) FROM {{checked_messages}}
