WITH analyses AS (
    SELECT id, machine_id, timestamp, CASE WHEN json_valid(wear_metals_ppm) THEN wear_metals_ppm::JSON END AS analysis
    FROM sensor_data
    WHERE machine_id IS NOT NULL
        AND NOT regexp_matches(regexp_replace(wear_metals_ppm, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
entries AS (
    SELECT analyses.id, machine_id, timestamp, entry.key AS metal, entry.type, try_cast(entry.value AS DOUBLE) AS ppm
    FROM analyses, json_each(analysis) entry
    WHERE json_type(analysis) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY analyses.id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT machine_id, metal, count(*) AS samples, avg(ppm) AS mean_ppm, max(ppm) AS max_ppm,
    first(ppm ORDER BY timestamp DESC NULLS LAST, id DESC) AS latest_ppm
FROM entries
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY ALL
