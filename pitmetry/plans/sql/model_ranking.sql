-- The stored means are whole numbers of 1e-6 and 1e-8, so that each rounding is exact.
WITH sums AS (
    SELECT type_id, brand_id, count(*) AS total,
        (sum(oil_temp_c) * 1000000)::HUGEINT AS temp_sum, nullif(count(oil_temp_c), 0) AS temps,
        (sum(vibration_rms_mm_s) * 100000000)::HUGEINT AS vib_sum, nullif(count(vibration_rms_mm_s), 0) AS vibs
    FROM sensor_data
    JOIN machines USING (machine_id)
    GROUP BY ALL
),
stored AS (
    SELECT *,
        sign(temp_sum) * ((2 * abs(temp_sum) + temps) // (2 * temps)) AS temp_mean,
        sign(vib_sum) * ((2 * abs(vib_sum) + vibs) // (2 * vibs)) AS vib_mean
    FROM sums
)
SELECT type_id, brand_id,
    (row_number() OVER (ORDER BY temp_mean DESC NULLS FIRST, type_id, brand_id NULLS LAST))::INT AS rank_no,
    t.name AS type_name, coalesce(b.name, '') AS brand_name,
    (round_even(temp_mean / 10000, 0) / 100)::DECIMAL(10, 2) AS "temp",
    (round_even(vib_mean / 1000000, 0) / 100)::DECIMAL(10, 2) AS vib,
    total
FROM stored
JOIN machine_types t USING (type_id)
LEFT JOIN brands b USING (brand_id)
