-- Step tables of every valid saved definition.
WITH dsteps AS (
    SELECT funnel_id, unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index, len(step_order) AS n
    FROM funnel_definitions
    WHERE step_order IS NOT NULL AND len(step_order) > 0 AND len(list_distinct(step_order)) = len(step_order)
),
ur AS (SELECT DISTINCT user_id, step_name FROM journey_events WHERE user_id IS NOT NULL),
reached AS (SELECT d.funnel_id, d.step_index, d.step_name, d.n, count(u.user_id) AS k
       FROM dsteps d LEFT JOIN ur u ON u.step_name = d.step_name GROUP BY d.funnel_id, d.step_index, d.step_name, d.n),
cont AS (SELECT a.funnel_id, a.step_index, count(*) AS c
       FROM dsteps a JOIN dsteps b ON b.funnel_id = a.funnel_id AND b.step_index = a.step_index + 1
       JOIN ur ua ON ua.step_name = a.step_name JOIN ur ub ON ub.step_name = b.step_name AND ub.user_id = ua.user_id
       GROUP BY a.funnel_id, a.step_index),
valid AS (SELECT funnel_id FROM reached WHERE step_index = 0 AND k > 0),
rows AS (
    SELECT r.funnel_id, r.step_index, r.step_name, r.k AS users_reached,
           CASE WHEN r.step_index = r.n - 1 THEN r.k ELSE coalesce(c.c, 0) END AS users_continued,
           CASE WHEN r.step_index = r.n - 1 THEN CAST(1.0 AS DOUBLE) WHEN r.k = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(coalesce(c.c, 0) AS DOUBLE) / r.k END AS step_conversion
    FROM reached r LEFT JOIN cont c ON c.funnel_id = r.funnel_id AND c.step_index = r.step_index
    WHERE r.funnel_id IN (SELECT funnel_id FROM valid)
)
SELECT CAST(funnel_id AS BIGINT) AS funnel_id, CAST(step_index AS INTEGER) AS step_index, step_name,
       CAST(users_reached AS BIGINT) AS users_reached, CAST(users_continued AS BIGINT) AS users_continued,
       step_conversion, CAST(1.0 AS DOUBLE) - step_conversion AS drop_off
FROM rows
