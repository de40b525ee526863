-- Distinct users per step of definition 1; unreached steps give 0.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
)
SELECT CAST(s.step_index AS INTEGER) AS step_index, s.step_name,
       CAST(count(DISTINCT e.user_id) AS BIGINT) AS users_reached
FROM steps s LEFT JOIN journey_events e ON e.step_name = s.step_name AND e.user_id IS NOT NULL
GROUP BY s.step_index, s.step_name
