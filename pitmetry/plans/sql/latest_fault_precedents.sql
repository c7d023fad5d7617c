WITH faults AS (
    SELECT * FROM {{vectors}} WHERE alert_label <> 'Normal' AND machine_id IS NOT NULL AND timestamp IS NOT NULL
),
latest AS (
    SELECT * FROM faults QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, id DESC) = 1
),
pairs AS (
    SELECT l.machine_id, l.id AS fault_id, f.id AS precedent_id, f.machine_id AS precedent_machine_id,
        f.alert_label AS precedent_label, round(list_cosine_similarity(l.vector, f.vector), 9) AS score
    FROM latest l
    JOIN faults f ON f.machine_id <> l.machine_id AND f.timestamp < l.timestamp
    WHERE list_dot_product(l.vector, l.vector) > 0 AND list_dot_product(f.vector, f.vector) > 0
)
SELECT *, (row_number() OVER (PARTITION BY machine_id ORDER BY score DESC, precedent_id))::INT AS rank_no
FROM pairs
WHERE score >= 0.98
QUALIFY rank_no <= 3
