SELECT machine_id,
    (row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC NULLS FIRST, id DESC))::INT AS rank_no,
    id AS reading_id, replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS time_text,
    alert_label AS label
FROM sensor_data
WHERE alert_label <> 'Normal' AND machine_id IS NOT NULL
QUALIFY rank_no <= 5
