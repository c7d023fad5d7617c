SELECT timestamp::DATE AS reading_date, count(*) AS readings, count(DISTINCT machine_id) AS machines,
    min(timestamp) AS first_time, max(timestamp) AS last_time, min(id) AS min_id, max(id) AS max_id,
    sum(oil_temp_c)::DECIMAL(28, 2) AS oil_temp_sum
FROM sensor_data
GROUP BY ALL
