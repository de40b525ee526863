-- Each attribute value's rows, users and first-touch users (null is a value).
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
rv AS (
    SELECT 'device' AS attribute, device AS value, user_id FROM journey_events
    UNION ALL SELECT 'acquisition_source' AS attribute, acquisition_source AS value, user_id FROM journey_events
    UNION ALL SELECT 'country_code' AS attribute, country_code AS value, user_id FROM journey_events
    UNION ALL SELECT 'signup_week' AS attribute, CAST(signup_week AS VARCHAR) AS value, user_id FROM journey_events
),
fv AS (
    SELECT 'device' AS attribute, device AS value FROM ft
    UNION ALL SELECT 'acquisition_source' AS attribute, acquisition_source AS value FROM ft
    UNION ALL SELECT 'country_code' AS attribute, country_code AS value FROM ft
    UNION ALL SELECT 'signup_week' AS attribute, CAST(signup_week AS VARCHAR) AS value FROM ft
),
rc AS (SELECT attribute, value, count(*) AS rows, count(DISTINCT user_id) AS users FROM rv GROUP BY attribute, value),
fc AS (SELECT attribute, value, count(*) AS n FROM fv GROUP BY attribute, value)
SELECT rc.attribute, rc.value, CAST(rc.rows AS BIGINT) AS rows, CAST(rc.users AS BIGINT) AS users,
       CAST(coalesce(fc.n, 0) AS BIGINT) AS first_touch_users
FROM rc LEFT JOIN fc ON fc.attribute = rc.attribute AND fc.value IS NOT DISTINCT FROM rc.value
