WITH periods AS (
    SELECT localisation_id, type_id, log.status, changed_at,
        lead(changed_at, 1, TIMESTAMPTZ '2025-04-07') OVER by_machine AS ended_at,
        log.status = 'En panne' AND lag(log.status) OVER by_machine IS DISTINCT FROM 'En panne' AS breaks_down
    FROM machine_status_log AS log JOIN machines USING (machine_id)
    WHERE log.status IS NOT NULL AND changed_at < TIMESTAMPTZ '2025-04-07'
    WINDOW by_machine AS (PARTITION BY machine_id ORDER BY changed_at, change_id)
),
days AS (
    SELECT *, unnest(generate_series(date_trunc('day', changed_at), ended_at, INTERVAL 1 DAY)) AS midnight FROM periods
),
shares AS (
    SELECT *,
        (epoch_us(least(ended_at, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(changed_at, midnight)))
            / 3.6e9 AS spent
    FROM days
)
SELECT localisation_id, type_id, midnight::DATE AS status_date,
    coalesce(sum(spent) FILTER (status = 'Actif'), 0) AS active_hours,
    coalesce(sum(spent) FILTER (status = 'En panne'), 0) AS down_hours,
    coalesce(sum(spent) FILTER (status NOT IN ('Actif', 'En panne')), 0) AS other_hours,
    count(*) FILTER (breaks_down AND midnight <= changed_at) AS breakdowns,
    active_hours / nullif(active_hours + down_hours, 0) AS availability
FROM shares
WHERE spent > 0 OR midnight <= changed_at
GROUP BY localisation_id, type_id, midnight
