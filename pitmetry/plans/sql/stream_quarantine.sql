SELECT delivery_id, received_at, reason, body FROM {{checked_messages}} WHERE reason IS NOT NULL
