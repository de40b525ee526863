-- Raw rows per step of definition 1 and all rows of the table.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
)
SELECT CAST(s.step_index AS INTEGER) AS step_index, s.step_name,
       CAST(count(e.step_name) AS BIGINT) AS event_rows,
       CAST((SELECT count(*) FROM journey_events) AS BIGINT) AS all_rows
FROM steps s LEFT JOIN journey_events e ON e.step_name = s.step_name
GROUP BY s.step_index, s.step_name
