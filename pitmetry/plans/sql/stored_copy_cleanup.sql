WITH contents AS (
    SELECT id, machine_id, timestamp,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (id, timestamp, wear_metals_ppm))))::VARCHAR AS content
    FROM {{placed_readings}}
)
SELECT repeat.id, repeat.machine_id, repeat.timestamp, min(twin.id) AS original_id
FROM contents repeat
JOIN contents twin USING (content)
WHERE twin.id < repeat.id AND abs(epoch_us(twin.timestamp) - epoch_us(repeat.timestamp)) <= 120000000
GROUP BY ALL
