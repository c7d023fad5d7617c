WITH sent AS (
    SELECT message ->> 'machine_id' AS machine_id, count(*) AS deliveries,
        epoch_us(min(received_at)) - epoch_us(message_time) AS delay_us,
        CASE WHEN delay_us BETWEEN 0 AND 86400000000 THEN delay_us / 1e6 END AS delay
    FROM {{timed_messages}}
    WHERE json_type(message -> 'machine_id') = 'VARCHAR' AND message_time IS NOT NULL
    GROUP BY 1, message_time
)
SELECT localisation_id, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (delay IS NULL) AS bad_clocks, count(*) FILTER (delay > 120) AS late_messages,
    avg(delay) AS mean_delay, stddev_samp(delay) AS jitter, max(delay) AS longest_delay
FROM sent
JOIN machines USING (machine_id)
GROUP BY localisation_id
