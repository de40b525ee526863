-- Per attribute: users compared, users whose first touch differs from their current profile, users without a profile.
WITH parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
ft AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY event_time IS NULL, event_time, event_id) AS rn
        FROM parsed p WHERE p.user_id IS NOT NULL
    ) WHERE rn = 1
),
cur AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, device DESC NULLS LAST,
               acquisition_source DESC NULLS LAST, country_code DESC NULLS LAST, signup_week DESC NULLS LAST,
               plan_tier DESC NULLS LAST) AS rn
        FROM user_profiles p
    ) WHERE rn = 1
),
j AS (SELECT ft.user_id, ft.device AS e_device, ft.acquisition_source AS e_acq, ft.country_code AS e_cc,
              CAST(ft.signup_week AS VARCHAR) AS e_week, c.user_id AS p_user, c.device AS p_device,
              c.acquisition_source AS p_acq, c.country_code AS p_cc, CAST(c.signup_week AS VARCHAR) AS p_week
       FROM ft LEFT JOIN cur c ON c.user_id = ft.user_id),
pairs AS (
    SELECT 'device' AS attribute, e_device AS e, p_device AS p, p_user FROM j
    UNION ALL SELECT 'acquisition_source', e_acq, p_acq, p_user FROM j
    UNION ALL SELECT 'country_code', e_cc, p_cc, p_user FROM j
    UNION ALL SELECT 'signup_week', e_week, p_week, p_user FROM j
)
SELECT attribute, CAST(count(*) FILTER (WHERE e IS NOT NULL AND p IS NOT NULL) AS BIGINT) AS users_compared,
       CAST(count(*) FILTER (WHERE e IS NOT NULL AND p IS NOT NULL AND e <> p) AS BIGINT) AS users_differing,
       CAST(count(*) FILTER (WHERE p_user IS NULL) AS BIGINT) AS users_without_profile
FROM pairs GROUP BY attribute
