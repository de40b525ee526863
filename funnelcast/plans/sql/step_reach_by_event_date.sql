-- Distinct users per UTC event date and funnel step (timed rows only).
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
)
SELECT CAST(p.event_time AS DATE) AS event_date, p.step_name, CAST(count(DISTINCT p.user_id) AS BIGINT) AS users
FROM parsed p WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL AND p.step_name IN (SELECT step_name FROM steps)
GROUP BY 1, 2
