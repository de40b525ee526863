-- Per step: users with two or more distinct events of it, and the extra events.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
per AS (SELECT e.user_id, e.step_name, count(DISTINCT e.event_id) AS k FROM journey_events e
       WHERE e.user_id IS NOT NULL GROUP BY e.user_id, e.step_name)
SELECT CAST(s.step_index AS INTEGER) AS step_index, s.step_name,
       CAST(count(p.user_id) FILTER (WHERE p.k >= 2) AS BIGINT) AS users_with_repeats,
       CAST(coalesce(sum(p.k) - count(p.user_id), 0) AS BIGINT) AS extra_events
FROM steps s LEFT JOIN per p ON p.step_name = s.step_name
GROUP BY s.step_index, s.step_name
