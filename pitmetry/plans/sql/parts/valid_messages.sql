SELECT * EXCLUDE (reason, body) FROM {{checked_messages}} WHERE reason IS NULL
