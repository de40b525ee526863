-- Segment funnels by current-profile values, gated at 200 first-step users, against the population.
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
cur AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, device DESC NULLS LAST,
               acquisition_source DESC NULLS LAST, country_code DESC NULLS LAST, signup_week DESC NULLS LAST,
               plan_tier DESC NULLS LAST) AS rn
        FROM user_profiles p
    ) WHERE rn = 1
),
pseg AS (
    SELECT user_id, 0 AS attr_index, 'device' AS segment_column, device AS segment_value FROM cur
    UNION ALL SELECT user_id, 1, 'acquisition_source', acquisition_source FROM cur
    UNION ALL SELECT user_id, 2, 'country_code', country_code FROM cur
    UNION ALL SELECT user_id, 3, 'signup_week', CAST(signup_week AS VARCHAR) FROM cur
    UNION ALL SELECT user_id, 4, 'plan_tier', plan_tier FROM cur
),
overall AS (SELECT CAST(count(*) FILTER (WHERE step_index = (SELECT n - 1 FROM n)) AS DOUBLE)
                   / count(*) FILTER (WHERE step_index = 0) AS e2e FROM reach),
agg AS (SELECT s.segment_column, s.segment_value,
              count(DISTINCT r.user_id) FILTER (WHERE r.step_index = 0) AS total_users,
              count(DISTINCT r.user_id) FILTER (WHERE r.step_index = (SELECT n - 1 FROM n)) AS last_users
       FROM pseg s JOIN reach r ON r.user_id = s.user_id WHERE s.segment_value IS NOT NULL
       GROUP BY s.segment_column, s.segment_value)
SELECT segment_column, segment_value, CAST(total_users AS BIGINT) AS total_users,
       CAST(last_users AS DOUBLE) / total_users AS end_to_end_conversion,
       CAST(last_users AS DOUBLE) / total_users - (SELECT e2e FROM overall) AS delta
FROM agg WHERE total_users >= 200
