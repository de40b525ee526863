-- Seconds from each user's earliest timed first step to earliest timed last step: count, exact lower median, mean.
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
per AS (
    SELECT user_id,
           min(event_time) FILTER (WHERE step_name = (SELECT step_name FROM steps WHERE step_index = 0)) AS t0,
           min(event_time) FILTER (WHERE step_name = (SELECT step_name FROM steps ORDER BY step_index DESC LIMIT 1)) AS t1
    FROM parsed WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
),
gaps AS (SELECT epoch_us(t1) - epoch_us(t0) AS gap_us FROM per WHERE epoch_us(t1) - epoch_us(t0) >= 0),
ranked AS (SELECT gap_us, row_number() OVER (ORDER BY gap_us) AS rn, count(*) OVER () AS k FROM gaps)
SELECT CAST((SELECT count(*) FROM gaps) AS BIGINT) AS converters,
       (SELECT gap_us / 1000000.0 FROM ranked WHERE rn = CAST(ceil(k / 2.0) AS BIGINT)) AS median_seconds,
       CAST((SELECT sum(CAST(gap_us AS HUGEINT)) FROM gaps) AS DOUBLE) / CAST((SELECT count(*) FROM gaps) AS DOUBLE) / 1000000.0 AS mean_seconds
