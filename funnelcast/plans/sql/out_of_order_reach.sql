-- Per step after the first: reach, reach without the previous step, earlier than the previous step.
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
us AS (SELECT p.user_id, s.step_index, min(p.event_time) AS t
       FROM parsed p JOIN steps s ON s.step_name = p.step_name WHERE p.user_id IS NOT NULL GROUP BY p.user_id, s.step_index)
SELECT CAST(s.step_index AS INTEGER) AS step_index, s.step_name,
       CAST(count(cur.user_id) AS BIGINT) AS users_reached,
       CAST(count(cur.user_id) FILTER (WHERE prev.user_id IS NULL) AS BIGINT) AS skipped_previous,
       CAST(count(cur.user_id) FILTER (WHERE cur.t < prev.t) AS BIGINT) AS reversed
FROM steps s LEFT JOIN us cur ON cur.step_index = s.step_index
LEFT JOIN us prev ON prev.user_id = cur.user_id AND prev.step_index = s.step_index - 1
WHERE s.step_index >= 1
GROUP BY s.step_index, s.step_name
