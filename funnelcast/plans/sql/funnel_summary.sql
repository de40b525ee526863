-- First-step users and end-to-end conversion of definition 1.
WITH d AS (SELECT step_order FROM funnel_definitions WHERE funnel_id = 1),
firsts AS (
    SELECT count(DISTINCT user_id) AS n FROM journey_events
    WHERE user_id IS NOT NULL AND step_name = (SELECT step_order[1] FROM d)
),
lasts AS (
    SELECT count(DISTINCT user_id) AS n FROM journey_events
    WHERE user_id IS NOT NULL AND step_name = (SELECT step_order[len(step_order)] FROM d)
)
SELECT CAST(firsts.n AS BIGINT) AS total_users, CAST(lasts.n AS DOUBLE) / firsts.n AS end_to_end_conversion,
       (SELECT step_order FROM d) AS step_order
FROM firsts, lasts
