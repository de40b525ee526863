-- Per gated segment, its non-terminal step with the highest drop-off rate.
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
sr AS (
    SELECT s.attr_index, s.segment_column, s.segment_value, r.user_id, r.step_index
    FROM seg s JOIN reach r ON r.user_id = s.user_id
    WHERE s.segment_value IS NOT NULL
),
sreached AS (
    SELECT attr_index, segment_column, segment_value, step_index, count(*) AS k
    FROM sr GROUP BY attr_index, segment_column, segment_value, step_index
),
scont AS (
    SELECT a.attr_index, a.segment_column, a.segment_value, a.step_index, count(*) AS c
    FROM sr a JOIN sr b ON a.user_id = b.user_id AND a.attr_index = b.attr_index AND b.step_index = a.step_index + 1
    GROUP BY a.attr_index, a.segment_column, a.segment_value, a.step_index
),
segs AS (
    SELECT attr_index, segment_column, segment_value, k AS total_users FROM sreached
    WHERE step_index = 0 AND k >= greatest(500, 1)
),
sgrid AS (
    SELECT g.attr_index, g.segment_column, g.segment_value, g.total_users, st.step_index, st.step_name,
           coalesce(r.k, 0) AS users_reached, coalesce(c.c, 0) AS c
    FROM segs g CROSS JOIN steps st
    LEFT JOIN sreached r ON r.attr_index = g.attr_index AND r.segment_value = g.segment_value AND r.step_index = st.step_index
    LEFT JOIN scont c ON c.attr_index = g.attr_index AND c.segment_value = g.segment_value AND c.step_index = st.step_index
),
ssteps AS (
    SELECT g.attr_index, g.segment_column, g.segment_value, g.step_index, g.step_name, g.users_reached,
           CASE WHEN g.step_index = n.n - 1 THEN g.users_reached ELSE g.c END AS users_continued,
           CASE WHEN g.step_index = n.n - 1 THEN CAST(1.0 AS DOUBLE)
                WHEN g.users_reached = 0 THEN CAST(0.0 AS DOUBLE)
                ELSE CAST(g.c AS DOUBLE) / g.users_reached END AS step_conversion,
           g.total_users
    FROM sgrid g CROSS JOIN n
),
slast AS (
    SELECT attr_index, segment_value, users_reached AS last_users FROM ssteps WHERE step_index = (SELECT n - 1 FROM n)
),
sfull AS (
    SELECT s.*, CAST(1.0 AS DOUBLE) - s.step_conversion AS drop_off,
           CAST(l.last_users AS DOUBLE) / s.total_users AS end_to_end_conversion
    FROM ssteps s JOIN slast l ON l.attr_index = s.attr_index AND l.segment_value = s.segment_value
)
SELECT segment_column, segment_value, CAST(step_index AS INTEGER) AS step_index, step_name, drop_off
FROM (SELECT *, row_number() OVER (PARTITION BY attr_index, segment_value ORDER BY drop_off DESC, step_index) AS rk
      FROM sfull WHERE step_index < (SELECT n - 1 FROM n)) WHERE rk = 1
