-- By brute force: for each row of "queries", the most similar row of "library". Both have an id and a vector.
SELECT id, best.score, -best.negated_id AS signature_id
FROM (
    SELECT q.id, max({'score': round(list_cosine_similarity(q.vector, s.vector), 9), 'negated_id': -s.id}) AS best
    FROM queries q, library s
    WHERE list_dot_product(q.vector, q.vector) > 0 AND list_dot_product(s.vector, s.vector) > 0
    GROUP BY q.id
)
