-- Each user's earliest event (timed first, then smallest event id) and its attributes.
WITH d AS (
    SELECT step_order, min_segment_size, min_conversion_delta, min_step_delta
    FROM funnel_definitions WHERE funnel_id = 1
),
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
seg AS (
    SELECT user_id, 0 AS attr_index, 'device' AS segment_column, device AS segment_value FROM ft
    UNION ALL SELECT user_id, 1, 'acquisition_source', acquisition_source FROM ft
    UNION ALL SELECT user_id, 2, 'country_code', country_code FROM ft
    UNION ALL SELECT user_id, 3, 'signup_week', CAST(signup_week AS VARCHAR) FROM ft
),
fs AS (SELECT DISTINCT user_id FROM parsed WHERE step_name = (SELECT step_order[1] FROM d)),
ls AS (SELECT DISTINCT user_id FROM parsed WHERE step_name = (SELECT step_order[len(step_order)] FROM d)),
overall AS (SELECT CAST((SELECT count(*) FROM ls) AS DOUBLE) / (SELECT count(*) FROM fs) AS overall_end_to_end),
sizes AS (
    SELECT s.attr_index, s.segment_column, s.segment_value, count(fs.user_id) AS segment_n,
           count(ls.user_id) AS segment_last
    FROM seg s LEFT JOIN fs ON fs.user_id = s.user_id LEFT JOIN ls ON ls.user_id = s.user_id
    WHERE s.segment_value IS NOT NULL
    GROUP BY s.attr_index, s.segment_column, s.segment_value
    HAVING count(fs.user_id) >= greatest((SELECT min_segment_size FROM d), 1)
),
deltas AS (
    SELECT attr_index, segment_column, segment_value, segment_n,
           CAST(segment_last AS DOUBLE) / segment_n AS segment_end_to_end, overall_end_to_end,
           CAST(segment_last AS DOUBLE) / segment_n - overall_end_to_end AS end_to_end_delta_pp
    FROM sizes CROSS JOIN overall
)
SELECT user_id, step_name AS first_step_name, event_time AS first_event_time, device, acquisition_source, country_code, signup_week FROM ft
