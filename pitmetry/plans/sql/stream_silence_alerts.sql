SELECT machine_id, timestamp AS last_seen, timestamp + INTERVAL 120 SECOND AS offline_at,
    lead(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp) AS back_at
FROM (SELECT DISTINCT machine_id, timestamp FROM {{placed_readings}})
QUALIFY coalesce(back_at, max(timestamp) OVER ()) > offline_at
