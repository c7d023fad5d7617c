WITH medians AS (
    SELECT machine_id, measure, type_id, brand_id, median(value::DOUBLE) AS machine_median
    FROM (SELECT * FROM sensor_data JOIN machines USING (machine_id))
        UNPIVOT (value FOR measure IN (oil_temp_c, vibration_rms_mm_s))
    WHERE alert_label = 'Normal' AND type_id IS NOT NULL AND brand_id IS NOT NULL AND value <> 0
    GROUP BY ALL
)
SELECT *, count(*) OVER model AS peers, median(machine_median) OVER model AS model_median,
    machine_median / nullif(model_median, 0) AS ratio
FROM medians
WINDOW model AS (PARTITION BY type_id, brand_id, measure)
