WITH marked AS (
    SELECT *, coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER history) > 120000000, true)::INT AS opens
    FROM {{placed_readings}}
    WINDOW history AS (PARTITION BY machine_id ORDER BY timestamp, id)
),
numbered AS (
    SELECT *, (sum(opens) OVER (PARTITION BY machine_id ORDER BY timestamp, id))::BIGINT AS session_no FROM marked
)
SELECT machine_id, session_no, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS readings, count(*) FILTER (alert_label <> 'Normal') AS faults
FROM numbered
GROUP BY ALL
