-- End-to-end conversion of crossed first-touch segments of every attribute pair.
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
reach AS (
    SELECT DISTINCT e.user_id, s.step_index
    FROM journey_events e JOIN steps s ON e.step_name = s.step_name
    WHERE e.user_id IS NOT NULL
),
reached AS (
    SELECT s.step_index, s.step_name, count(r.user_id) AS users_reached
    FROM steps s LEFT JOIN reach r ON r.step_index = s.step_index
    GROUP BY s.step_index, s.step_name
),
cont AS (
    SELECT a.step_index, count(*) AS c
    FROM reach a JOIN reach b ON a.user_id = b.user_id AND b.step_index = a.step_index + 1
    GROUP BY a.step_index
),
fsteps AS (
    SELECT r.step_index, r.step_name, r.users_reached,
           CASE WHEN r.step_index = n.n - 1 THEN r.users_reached ELSE coalesce(c.c, 0) END AS users_continued,
           CASE WHEN r.step_index = n.n - 1 THEN CAST(1.0 AS DOUBLE)
                WHEN r.users_reached = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(coalesce(c.c, 0) AS DOUBLE) / r.users_reached END AS step_conversion,
           CAST(1.0 AS DOUBLE) - CASE WHEN r.step_index = n.n - 1 THEN CAST(1.0 AS DOUBLE)
                WHEN r.users_reached = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(coalesce(c.c, 0) AS DOUBLE) / r.users_reached END AS drop_off
    FROM reached r CROSS JOIN n LEFT JOIN cont c ON c.step_index = r.step_index
),
firsts AS (SELECT DISTINCT user_id FROM reach WHERE step_index = 0),
lasts AS (SELECT DISTINCT user_id FROM reach WHERE step_index = (SELECT n - 1 FROM n)),
overall AS (SELECT CAST((SELECT count(*) FROM lasts) AS DOUBLE) / (SELECT count(*) FROM firsts) AS e2e),
pairs AS (
    SELECT a.segment_column AS attribute_a, a.segment_value AS value_a, b.segment_column AS attribute_b,
           b.segment_value AS value_b, a.user_id
    FROM seg a JOIN seg b ON a.user_id = b.user_id AND a.attr_index < b.attr_index
    WHERE a.segment_value IS NOT NULL AND b.segment_value IS NOT NULL
),
agg AS (SELECT attribute_a, value_a, attribute_b, value_b, count(f.user_id) AS segment_n, count(l.user_id) AS last_users
       FROM pairs p LEFT JOIN firsts f ON f.user_id = p.user_id LEFT JOIN lasts l ON l.user_id = p.user_id
       GROUP BY attribute_a, value_a, attribute_b, value_b)
SELECT attribute_a, value_a, attribute_b, value_b, CAST(segment_n AS BIGINT) AS segment_n,
       CAST(last_users AS DOUBLE) / segment_n AS segment_end_to_end,
       CAST(last_users AS DOUBLE) / segment_n - (SELECT e2e FROM overall) AS delta
FROM agg WHERE segment_n >= 500
