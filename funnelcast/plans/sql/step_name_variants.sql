-- Step names that equal a funnel step only after trimming, lower-casing and reading - as _.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
v AS (SELECT step_name, replace(lower(regexp_replace(regexp_replace(step_name, '^\s+', ''), '\s+$', '')), '-', '_') AS canonical_step, user_id FROM journey_events
      WHERE step_name NOT IN (SELECT step_name FROM steps) AND replace(lower(regexp_replace(regexp_replace(step_name, '^\s+', ''), '\s+$', '')), '-', '_') IN (SELECT step_name FROM steps)),
exact AS (SELECT DISTINCT user_id, step_name FROM journey_events WHERE user_id IS NOT NULL)
SELECT v.step_name, any_value(v.canonical_step) AS canonical_step, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT v.user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT v.user_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM exact x WHERE x.user_id = v.user_id AND x.step_name = v.canonical_step)) AS BIGINT) AS lost_users
FROM v GROUP BY v.step_name
