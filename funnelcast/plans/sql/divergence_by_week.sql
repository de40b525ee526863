-- Divergent first-touch segments inside each weekly entry cohort, against the cohort's own rate.
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
n AS (SELECT count(*) AS n FROM steps),
parsed AS (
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
seg AS (
    SELECT user_id, 0 AS attr_index, 'device' AS segment_column, device AS segment_value FROM ft
    UNION ALL SELECT user_id, 1 AS attr_index, 'acquisition_source' AS segment_column, acquisition_source AS segment_value FROM ft
    UNION ALL SELECT user_id, 2 AS attr_index, 'country_code' AS segment_column, country_code AS segment_value FROM ft
    UNION ALL SELECT user_id, 3 AS attr_index, 'signup_week' AS segment_column, CAST(signup_week AS VARCHAR) AS segment_value FROM ft
),
entry AS (SELECT p.user_id, date_trunc('week', min(p.event_time))::DATE AS week_start FROM parsed p
         WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL AND p.step_name = (SELECT step_name FROM steps WHERE step_index = 0)
         GROUP BY p.user_id),
reach AS (
    SELECT DISTINCT e.user_id, s.step_index
    FROM journey_events e JOIN steps s ON e.step_name = s.step_name
    WHERE e.user_id IS NOT NULL
),
firsts AS (SELECT DISTINCT user_id FROM reach WHERE step_index = 0),
lasts AS (SELECT DISTINCT user_id FROM reach WHERE step_index = (SELECT n - 1 FROM n)),
coh AS (SELECT e.week_start, count(f.user_id) AS n0, count(l.user_id) AS nl FROM entry e
          LEFT JOIN firsts f ON f.user_id = e.user_id LEFT JOIN lasts l ON l.user_id = e.user_id GROUP BY e.week_start),
sg AS (SELECT e.week_start, s.attr_index, s.segment_column, s.segment_value, count(f.user_id) AS segment_n,
          count(l.user_id) AS nl FROM entry e JOIN seg s ON s.user_id = e.user_id
          LEFT JOIN firsts f ON f.user_id = e.user_id LEFT JOIN lasts l ON l.user_id = e.user_id
          WHERE s.segment_value IS NOT NULL GROUP BY e.week_start, s.attr_index, s.segment_column, s.segment_value),
d AS (SELECT sg.week_start, sg.segment_column, sg.segment_value, sg.segment_n,
          CAST(sg.nl AS DOUBLE) / sg.segment_n AS segment_end_to_end, CAST(coh.nl AS DOUBLE) / coh.n0 AS cohort_end_to_end
          FROM sg JOIN coh ON coh.week_start = sg.week_start WHERE sg.segment_n >= 200)
SELECT week_start, segment_column, segment_value, CAST(segment_n AS BIGINT) AS segment_n, segment_end_to_end,
       cohort_end_to_end, segment_end_to_end - cohort_end_to_end AS delta,
       CASE WHEN segment_end_to_end - cohort_end_to_end < 0 THEN 'lower' ELSE 'higher' END AS direction
FROM d WHERE abs(segment_end_to_end - cohort_end_to_end) >= 0.04
