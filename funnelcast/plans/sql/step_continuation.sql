-- Users having both a step and the next step of definition 1.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
reach AS (
    SELECT DISTINCT e.user_id, s.step_index
    FROM journey_events e JOIN steps s ON e.step_name = s.step_name
    WHERE e.user_id IS NOT NULL
)
SELECT CAST(a.step_index AS INTEGER) AS step_index, a.step_name, b.step_name AS next_step_name,
       CAST((SELECT count(*) FROM reach x JOIN reach y ON x.user_id = y.user_id
             WHERE x.step_index = a.step_index AND y.step_index = b.step_index) AS BIGINT) AS users_continued
FROM steps a JOIN steps b ON b.step_index = a.step_index + 1
