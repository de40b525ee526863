-- Planted probability of each later step of definition 1 for every user's current profile.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
cur AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, device DESC NULLS LAST,
               acquisition_source DESC NULLS LAST, country_code DESC NULLS LAST, signup_week DESC NULLS LAST,
               plan_tier DESC NULLS LAST) AS rn
        FROM user_profiles p
    ) WHERE rn = 1
)
SELECT c.user_id, CAST(s.step_index AS INTEGER) AS step_index, s.step_name,
       CAST(CASE s.step_index
            WHEN 1 THEN CASE WHEN c.signup_week IS NULL THEN 0.75 ELSE greatest(0.05, 0.75 - 0.03 * c.signup_week) END
            WHEN 2 THEN CASE WHEN c.acquisition_source = 'paid_social' THEN greatest(0.05, 0.55 - 0.28) ELSE 0.55 END
            WHEN 3 THEN CASE WHEN c.country_code = 'CX' THEN greatest(0.05, 0.80 - 0.22) ELSE 0.80 END
            WHEN 4 THEN CASE WHEN c.device = 'mobile' THEN greatest(0.05, 0.85 - 0.35) ELSE 0.85 END
            ELSE 0.90 END AS DOUBLE) AS probability
FROM cur c CROSS JOIN steps s WHERE s.step_index BETWEEN 1 AND 5
