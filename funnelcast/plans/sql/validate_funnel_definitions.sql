-- Each saved definition's validity, first failing reason and existing attributes.
WITH firsts AS (SELECT DISTINCT step_name FROM journey_events WHERE user_id IS NOT NULL),
cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM journey_events)),
attrs AS (
    SELECT funnel_id, a, min(i) AS i FROM (
        SELECT funnel_id, unnest(attribute_columns) AS a, generate_subscripts(attribute_columns, 1) AS i FROM funnel_definitions
    ) WHERE a IN (SELECT column_name FROM cols) GROUP BY funnel_id, a
),
alist AS (SELECT funnel_id, list(a ORDER BY i) AS attributes_analyzed FROM attrs GROUP BY funnel_id),
r AS (
    SELECT d.funnel_id,
           CASE WHEN d.step_order IS NULL OR len(d.step_order) = 0 THEN 'empty_steps'
                WHEN len(list_distinct(d.step_order)) < len(d.step_order) THEN 'repeated_step'
                WHEN d.step_order[1] NOT IN (SELECT step_name FROM firsts) THEN 'no_first_step_users' END AS reason
    FROM funnel_definitions d
)
SELECT r.funnel_id, r.reason IS NULL AS valid, r.reason,
       coalesce(a.attributes_analyzed, CAST([] AS VARCHAR[])) AS attributes_analyzed
FROM r LEFT JOIN alist a ON a.funnel_id = r.funnel_id
