WITH labelled AS (
    SELECT * FROM sensor_data LEFT JOIN machines USING (machine_id) WHERE alert_label IS NOT NULL
),
banded (factor, band_start, alert_label) AS (
    SELECT 'humidity', floor(humidity_percent / 10) * 10, alert_label FROM labelled
    UNION ALL
    SELECT 'ambient', floor(ambient_temp / 5) * 5, alert_label FROM labelled
    UNION ALL
    SELECT 'elevation', floor(niveau_elevation_machine / 250) * 250, alert_label FROM labelled
)
SELECT factor, band_start::BIGINT AS band_start, count(*) AS readings,
    count(*) FILTER (alert_label <> 'Normal') AS faults, faults / readings AS fault_rate
FROM banded
GROUP BY 1, 2
