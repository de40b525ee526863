-- One row per event id with a user and a parsed time.
WITH parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
)
SELECT DISTINCT event_id, user_id, step_name, event_time, device, acquisition_source, country_code, signup_week,
       timezone('UTC', received_at) AS received_at
FROM parsed WHERE user_id IS NOT NULL AND event_time IS NOT NULL
