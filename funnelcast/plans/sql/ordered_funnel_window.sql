-- Users passing definition 1's six steps in time order within 86400 seconds of a first-step row (greedy chains).
WITH steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) - 1 AS step_index
    FROM funnel_definitions WHERE funnel_id = 1
),
parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
tr AS (SELECT p.user_id, s.step_index, p.event_time AS t FROM parsed p JOIN steps s ON s.step_name = p.step_name
       WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL),
c0 AS (SELECT user_id, t AS t0 FROM tr WHERE step_index = 0),
c1 AS (SELECT c0.*, (SELECT min(x.t) FROM tr x WHERE x.user_id = c0.user_id AND x.step_index = 1
       AND x.t >= c0.t0) AS t1 FROM c0),
c2 AS (SELECT c1.*, (SELECT min(x.t) FROM tr x WHERE x.user_id = c1.user_id AND x.step_index = 2
       AND x.t >= c1.t1) AS t2 FROM c1),
c3 AS (SELECT c2.*, (SELECT min(x.t) FROM tr x WHERE x.user_id = c2.user_id AND x.step_index = 3
       AND x.t >= c2.t2) AS t3 FROM c2),
c4 AS (SELECT c3.*, (SELECT min(x.t) FROM tr x WHERE x.user_id = c3.user_id AND x.step_index = 4
       AND x.t >= c3.t3) AS t4 FROM c3),
c5 AS (SELECT c4.*, (SELECT min(x.t) FROM tr x WHERE x.user_id = c4.user_id AND x.step_index = 5
       AND x.t >= c4.t4) AS t5 FROM c4),
per AS (SELECT user_id,
       bool_or(TRUE) AS o0,
       bool_or(epoch_us(t1) - epoch_us(t0) <= 86400000000) AS o1,
       bool_or(epoch_us(t2) - epoch_us(t0) <= 86400000000) AS o2,
       bool_or(epoch_us(t3) - epoch_us(t0) <= 86400000000) AS o3,
       bool_or(epoch_us(t4) - epoch_us(t0) <= 86400000000) AS o4,
       bool_or(epoch_us(t5) - epoch_us(t0) <= 86400000000) AS o5
       FROM c5 GROUP BY user_id),
cnt AS (SELECT count(*) FILTER (WHERE o0) AS u0, count(*) FILTER (WHERE o1) AS u1, count(*) FILTER (WHERE o2) AS u2, count(*) FILTER (WHERE o3) AS u3, count(*) FILTER (WHERE o4) AS u4, count(*) FILTER (WHERE o5) AS u5 FROM per),
rows AS (
    SELECT 0 AS step_index, u0 AS users_in_order, CAST(1.0 AS DOUBLE) AS conversion_from_previous FROM cnt
    UNION ALL SELECT 1 AS step_index, u1 AS users_in_order, CASE WHEN u0 = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(u1 AS DOUBLE) / u0 END AS conversion_from_previous FROM cnt
    UNION ALL SELECT 2 AS step_index, u2 AS users_in_order, CASE WHEN u1 = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(u2 AS DOUBLE) / u1 END AS conversion_from_previous FROM cnt
    UNION ALL SELECT 3 AS step_index, u3 AS users_in_order, CASE WHEN u2 = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(u3 AS DOUBLE) / u2 END AS conversion_from_previous FROM cnt
    UNION ALL SELECT 4 AS step_index, u4 AS users_in_order, CASE WHEN u3 = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(u4 AS DOUBLE) / u3 END AS conversion_from_previous FROM cnt
    UNION ALL SELECT 5 AS step_index, u5 AS users_in_order, CASE WHEN u4 = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(u5 AS DOUBLE) / u4 END AS conversion_from_previous FROM cnt
)
SELECT CAST(r.step_index AS INTEGER) AS step_index, s.step_name, CAST(r.users_in_order AS BIGINT) AS users_in_order,
       r.conversion_from_previous
FROM rows r JOIN steps s ON s.step_index = r.step_index
