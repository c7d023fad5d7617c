WITH around AS (
    SELECT log_id, machine_id, date_intervention, timestamp::DATE - date_intervention AS days, alert_label
    FROM maintenance_log
    JOIN sensor_data USING (machine_id)
)
SELECT log_id, machine_id, date_intervention,
    count(*) FILTER (days < 0) AS readings_before,
    count(*) FILTER (days < 0 AND alert_label <> 'Normal') AS faults_before,
    count(*) FILTER (days > 0) AS readings_after,
    count(*) FILTER (days > 0 AND alert_label <> 'Normal') AS faults_after,
    faults_before / nullif(readings_before, 0) AS rate_before,
    faults_after / nullif(readings_after, 0) AS rate_after
FROM around
WHERE abs(days) BETWEEN 1 AND 7
GROUP BY log_id, machine_id, date_intervention
