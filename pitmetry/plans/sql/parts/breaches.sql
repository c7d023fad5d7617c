SELECT id, measure, side, machine_id, timestamp, measured::DOUBLE AS measured_value, bound::DOUBLE AS limit_value
FROM {{bounded_measures}}
WHERE CASE side WHEN 'max' THEN measured > bound ELSE measured < bound END
