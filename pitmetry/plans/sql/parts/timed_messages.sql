-- The JSON messages with their own time, where that is a real one in the agreed format.
SELECT
    *,
    CASE WHEN regexp_full_match(message ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(message ->> 'timestamp' AS TIMESTAMP)::TIMESTAMPTZ
    END AS message_time
FROM {{json_messages}}
