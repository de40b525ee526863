-- Segment conversion beside the mean conversion of its users' peers (same other first-touch values).
WITH d AS (SELECT step_order, min_segment_size FROM funnel_definitions WHERE funnel_id = 1),
parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e WHERE e.user_id IS NOT NULL
),
ft AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY event_time IS NULL, event_time, event_id) AS rn
        FROM parsed p
    ) WHERE rn = 1
),
pop AS (
    SELECT device, acquisition_source AS source, country_code AS country, CAST(signup_week AS VARCHAR) AS week,
           CAST(user_id IN (SELECT user_id FROM parsed WHERE step_name = (SELECT step_order[len(step_order)] FROM d)) AS INT) AS c
    FROM ft WHERE user_id IN (SELECT user_id FROM parsed WHERE step_name = (SELECT step_order[1] FROM d))
),
peers AS (
    SELECT 'device' AS segment_column, device AS segment_value, c, avg(c) OVER (PARTITION BY source, country, week) AS e FROM pop
    UNION ALL SELECT 'acquisition_source', source, c, avg(c) OVER (PARTITION BY device, country, week) FROM pop
    UNION ALL SELECT 'country_code', country, c, avg(c) OVER (PARTITION BY device, source, week) FROM pop
    UNION ALL SELECT 'signup_week', week, c, avg(c) OVER (PARTITION BY device, source, country) FROM pop
)
SELECT segment_column, segment_value, count(*) AS segment_n, avg(c) AS conversion, (SELECT avg(c) FROM pop) AS overall_conversion,
       avg(e) AS expected_conversion, round(avg(c) - avg(e), 12) AS adjusted_delta
FROM peers WHERE segment_value IS NOT NULL GROUP BY 1, 2
HAVING count(*) >= greatest((SELECT min_segment_size FROM d), 1)
