WITH marked AS (
    SELECT *, row_number() OVER history AS position,
        (oil_temp_c IS DISTINCT FROM lag(oil_temp_c) OVER history)::INT AS opens
    FROM {{placed_readings}}
    WINDOW history AS (PARTITION BY machine_id ORDER BY timestamp, id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY machine_id ORDER BY position) AS run FROM marked)
SELECT arg_min(id, position) AS first_id, machine_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    oil_temp_c, count(*) AS readings
FROM numbered
WHERE oil_temp_c <> 0
GROUP BY machine_id, run, oil_temp_c
HAVING count(*) >= 6
