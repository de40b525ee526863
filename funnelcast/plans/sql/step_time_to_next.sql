-- Per non-terminal step: users with a gap to the next step, exact lower median and mean.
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
us AS (SELECT p.user_id, s.step_index, min(p.event_time) AS t FROM parsed p JOIN steps s ON s.step_name = p.step_name
       WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL GROUP BY p.user_id, s.step_index),
gaps AS (SELECT a.step_index, epoch_us(b.t) - epoch_us(a.t) AS gap_us, (epoch_us(b.t) - epoch_us(a.t)) / 1000000.0 AS gap
         FROM us a JOIN us b ON a.user_id = b.user_id AND b.step_index = a.step_index + 1
         WHERE b.t >= a.t),
ranked AS (SELECT step_index, gap, row_number() OVER (PARTITION BY step_index ORDER BY gap) AS rn,
                          count(*) OVER (PARTITION BY step_index) AS k FROM gaps),
med AS (SELECT step_index, gap AS median_seconds FROM ranked WHERE rn = CAST(ceil(k / 2.0) AS BIGINT)),
stats AS (SELECT step_index, count(*) AS users, CAST(sum(CAST(gap_us AS HUGEINT)) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 1000000.0 AS mean_seconds FROM gaps GROUP BY step_index)
SELECT CAST(s.step_index AS INTEGER) AS step_index, s.step_name, CAST(coalesce(st.users, 0) AS BIGINT) AS users,
       CAST(m.median_seconds AS DOUBLE) AS median_seconds, CAST(st.mean_seconds AS DOUBLE) AS mean_seconds
FROM steps s LEFT JOIN stats st ON st.step_index = s.step_index LEFT JOIN med m ON m.step_index = s.step_index
WHERE s.step_index < (SELECT n - 1 FROM n)
