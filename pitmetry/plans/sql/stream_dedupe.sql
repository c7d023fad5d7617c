SELECT message ->> 'machine_id' AS machine_id, message_time AS event_time, delivery_id, received_at, body
FROM {{timed_messages}}
WHERE json_type(message, 'machine_id') = 'VARCHAR' AND message_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id, event_time ORDER BY received_at, delivery_id) = 1
