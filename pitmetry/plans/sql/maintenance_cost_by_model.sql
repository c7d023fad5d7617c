WITH monthly AS (
    SELECT type_id, brand_id, date_trunc('month', date_intervention)::DATE AS month_start, count(*) AS interventions,
        count(DISTINCT machine_id) AS machines, sum(coalesce(cout_pieces, 0))::DECIMAL(28, 2) AS cost
    FROM maintenance_log
    JOIN machines USING (machine_id)
    GROUP BY ALL
)
SELECT *,
    (sum(cost) OVER (PARTITION BY type_id, brand_id ORDER BY month_start))::DECIMAL(28, 2) AS cumulative_cost,
    (rank() OVER (PARTITION BY month_start ORDER BY cost DESC))::INT AS cost_rank
FROM monthly
