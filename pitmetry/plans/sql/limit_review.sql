SELECT type_id, brand_id, measure, side, bound::DOUBLE AS limit_value, count(*) AS normal_values,
    count(*) FILTER (CASE side WHEN 'max' THEN measured > bound ELSE measured < bound END) AS false_alarms,
    avg(nullif(measured, 0))
        + stddev_samp(nullif(measured, 0)) * CASE side WHEN 'max' THEN 3 ELSE -3 END AS suggested_limit
FROM {{bounded_measures}}
WHERE alert_label = 'Normal' AND measured IS NOT NULL
GROUP BY type_id, brand_id, measure, side, bound
