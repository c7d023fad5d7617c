SELECT stats.*, coalesce(alerts, '[]') AS recent_alerts
FROM {{machine_stats}} stats
LEFT JOIN (
    SELECT machine_id, to_json(list({'time': time_text, 'label': label} ORDER BY rank_no))::VARCHAR AS alerts
    FROM {{recent_alerts}}
    GROUP BY machine_id
) USING (machine_id)
