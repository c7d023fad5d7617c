-- The deliveries whose body is a strict JSON object. DuckDB also accepts bare NaN and trailing commas.
SELECT delivery_id, received_at, body, CASE WHEN json_valid(body) THEN body::JSON END AS message
FROM telemetry_messages
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
