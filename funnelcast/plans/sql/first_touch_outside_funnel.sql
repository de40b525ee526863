-- Users whose earliest event is not a funnel step, by that event's name.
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
),
ft AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY event_time IS NULL, event_time, event_id) AS rn
        FROM parsed p WHERE p.user_id IS NOT NULL
    ) WHERE rn = 1
),
firsts AS (SELECT DISTINCT user_id FROM journey_events WHERE user_id IS NOT NULL AND step_name = (SELECT step_name FROM steps WHERE step_index = 0))
SELECT ft.step_name AS first_step_name, CAST(count(*) AS BIGINT) AS users,
       CAST(count(f.user_id) AS BIGINT) AS reached_first_step
FROM ft LEFT JOIN firsts f ON f.user_id = ft.user_id
WHERE ft.step_name NOT IN (SELECT step_name FROM steps)
GROUP BY ft.step_name
