-- Non-terminal step of definition 1 with the highest drop-off rate; earliest step on ties.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
n AS (SELECT count(*) AS n FROM steps),
reach AS (
    SELECT DISTINCT e.user_id, s.step_index
    FROM journey_events e JOIN steps s ON e.step_name = s.step_name
    WHERE e.user_id IS NOT NULL
),
reached AS (
    SELECT s.step_index, s.step_name, count(r.user_id) AS users_reached
    FROM steps s LEFT JOIN reach r ON r.step_index = s.step_index
    GROUP BY s.step_index, s.step_name
),
cont AS (
    SELECT a.step_index, count(*) AS c
    FROM reach a JOIN reach b ON a.user_id = b.user_id AND b.step_index = a.step_index + 1
    GROUP BY a.step_index
),
fsteps AS (
    SELECT r.step_index, r.step_name, r.users_reached,
           CASE WHEN r.step_index = n.n - 1 THEN r.users_reached ELSE coalesce(c.c, 0) END AS users_continued,
           CASE WHEN r.step_index = n.n - 1 THEN CAST(1.0 AS DOUBLE)
                WHEN r.users_reached = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(coalesce(c.c, 0) AS DOUBLE) / r.users_reached END AS step_conversion,
           CAST(1.0 AS DOUBLE) - CASE WHEN r.step_index = n.n - 1 THEN CAST(1.0 AS DOUBLE)
                WHEN r.users_reached = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(coalesce(c.c, 0) AS DOUBLE) / r.users_reached END AS drop_off
    FROM reached r CROSS JOIN n LEFT JOIN cont c ON c.step_index = r.step_index
)
SELECT CAST(step_index AS INTEGER) AS step_index, step_name, CAST(users_reached AS BIGINT) AS users_reached,
       CAST(users_continued AS BIGINT) AS users_continued, step_conversion, drop_off
FROM fsteps WHERE step_index < (SELECT n - 1 FROM n)
ORDER BY drop_off DESC, step_index LIMIT 1
