-- Per UTC entry date: entrants and the share reaching the last step.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
n AS (SELECT count(*) AS n FROM steps),
parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
entry AS (SELECT p.user_id, min(p.event_time) AS t FROM parsed p
         WHERE p.user_id IS NOT NULL AND p.step_name = (SELECT step_name FROM steps WHERE step_index = 0) AND p.event_time IS NOT NULL
         GROUP BY p.user_id),
conv AS (SELECT DISTINCT user_id FROM journey_events WHERE user_id IS NOT NULL
         AND step_name = (SELECT step_name FROM steps WHERE step_index = (SELECT n - 1 FROM n)))
SELECT CAST(e.t AS DATE) AS entry_date, CAST(count(*) AS BIGINT) AS entrants, CAST(count(c.user_id) AS BIGINT) AS converters,
       CAST(count(c.user_id) AS DOUBLE) / count(*) AS conversion
FROM entry e LEFT JOIN conv c ON c.user_id = e.user_id GROUP BY 1
