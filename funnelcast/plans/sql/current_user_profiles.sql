-- Latest profile version per user and the number of distinct versions.
WITH cur AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, device DESC NULLS LAST,
               acquisition_source DESC NULLS LAST, country_code DESC NULLS LAST, signup_week DESC NULLS LAST,
               plan_tier DESC NULLS LAST) AS rn
        FROM user_profiles p
    ) WHERE rn = 1
),
vers AS (SELECT user_id, count(*) AS versions FROM (SELECT DISTINCT * FROM user_profiles) GROUP BY user_id)
SELECT c.user_id, c.device, c.acquisition_source, c.country_code, c.signup_week, c.plan_tier,
       timezone('UTC', c.updated_at) AS updated_at, CAST(v.versions AS BIGINT) AS versions
FROM cur c JOIN vers v ON v.user_id = c.user_id
