-- Users with two or more non-null values of an attribute, and with both null and non-null.
WITH rv AS (
    SELECT 'device' AS attribute, device AS value, user_id FROM journey_events
    UNION ALL SELECT 'acquisition_source' AS attribute, acquisition_source AS value, user_id FROM journey_events
    UNION ALL SELECT 'country_code' AS attribute, country_code AS value, user_id FROM journey_events
    UNION ALL SELECT 'signup_week' AS attribute, CAST(signup_week AS VARCHAR) AS value, user_id FROM journey_events
),
per AS (SELECT attribute, user_id, count(DISTINCT value) AS k, count(*) FILTER (WHERE value IS NULL) AS nulls,
              count(value) AS vals FROM rv WHERE user_id IS NOT NULL GROUP BY attribute, user_id)
SELECT attribute, CAST(count(*) AS BIGINT) AS users_total, CAST(count(*) FILTER (WHERE k >= 2) AS BIGINT) AS users_with_changes,
       CAST(count(*) FILTER (WHERE nulls > 0 AND vals > 0) AS BIGINT) AS users_with_nulls
FROM per GROUP BY attribute
