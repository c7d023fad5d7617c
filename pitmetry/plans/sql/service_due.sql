WITH fleet AS (
    SELECT machine_id, coalesce(max(date_intervention), date_achat) AS since_date
    FROM machines
    LEFT JOIN maintenance_log USING (machine_id)
    GROUP BY machine_id, date_achat
),
rises AS (
    SELECT machine_id, hours_hmr - lag(hours_hmr) OVER (PARTITION BY machine_id ORDER BY timestamp, id) AS rise
    FROM {{placed_readings}}
    JOIN fleet USING (machine_id)
    WHERE hours_hmr > 0 AND (since_date IS NULL OR timestamp::DATE > since_date)
)
SELECT plan_id, machine_id, coalesce(est_critique, false) AS est_critique, since_date,
    CASE WHEN intervalle_jours > 0 THEN since_date + intervalle_jours END AS due_date,
    coalesce(hours, 0)::DECIMAL(28, 2) AS hours_run,
    coalesce(due_date <= DATE '2025-04-07' OR (intervalle_heures > 0 AND hours_run >= intervalle_heures), false) AS due
FROM maintenance_plan
JOIN fleet USING (machine_id)
LEFT JOIN (SELECT machine_id, sum(rise) AS hours FROM rises WHERE rise > 0 GROUP BY ALL) USING (machine_id)
