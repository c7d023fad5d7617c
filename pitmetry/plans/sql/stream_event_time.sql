SELECT delivery_id, coalesce(message_time, received_at) AS event_time, received_at AS ingested_at,
    CASE WHEN message_time IS NULL THEN 'arrival' ELSE 'message' END AS time_source,
    epoch_us(received_at) - epoch_us(message_time) AS delay_us,
    coalesce(delay_us > 120000000, false) AS late
FROM {{timed_messages}}
