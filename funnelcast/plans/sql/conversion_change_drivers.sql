-- Mix and rate effect of each first-touch value on the change in conversion between weekly entry cohorts.
WITH parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
d AS (SELECT step_order[1] AS first_step, step_order[len(step_order)] AS last_step FROM funnel_definitions WHERE funnel_id = 1),
entry AS (
    SELECT user_id, date_trunc('week', min(event_time))::DATE AS week_start FROM parsed, d
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND step_name = first_step GROUP BY user_id
),
touch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time IS NULL, event_time, event_id) AS rn
                   FROM parsed WHERE user_id IS NOT NULL) WHERE rn = 1
),
users AS (
    SELECT e.week_start, t.*, EXISTS (SELECT 1 FROM journey_events l, d WHERE l.user_id = e.user_id AND l.step_name = d.last_step) AS converted
    FROM entry e JOIN touch t USING (user_id)
),
cohorts AS (SELECT week_start, count(*) AS n, avg(converted::INT) AS c FROM users GROUP BY week_start),
seg AS (
    SELECT week_start, converted, 'device' AS attribute, device AS value FROM users
    UNION ALL SELECT week_start, converted, 'acquisition_source', acquisition_source FROM users
    UNION ALL SELECT week_start, converted, 'country_code', country_code FROM users
    UNION ALL SELECT week_start, converted, 'signup_week', CAST(signup_week AS VARCHAR) FROM users
),
counts AS (SELECT week_start, attribute, value, count(*) AS n, avg(converted::INT) AS c FROM seg GROUP BY ALL),
weeks AS (
    SELECT a.week_start, b.week_start AS prev_week, a.n, b.n AS prev_n, a.c AS r, b.c AS p
    FROM cohorts a JOIN cohorts b ON b.week_start = a.week_start - INTERVAL 7 DAY
),
found AS (
    SELECT DISTINCT w.*, s.attribute, s.value FROM weeks w JOIN counts s ON s.week_start IN (w.week_start, w.prev_week)
),
pairs AS (
    SELECT f.week_start, f.attribute, f.value, coalesce(a.n, 0) / f.n AS share, coalesce(b.n, 0) / f.prev_n AS prev_share,
           a.c AS conversion, b.c AS prev_conversion, f.r, f.p
    FROM found f
    LEFT JOIN counts a ON a.week_start = f.week_start AND a.attribute = f.attribute AND a.value IS NOT DISTINCT FROM f.value
    LEFT JOIN counts b ON b.week_start = f.prev_week AND b.attribute = f.attribute AND b.value IS NOT DISTINCT FROM f.value
)
SELECT week_start, attribute, value, share, prev_share, conversion, prev_conversion,
       (share - prev_share) * ((coalesce(conversion, prev_conversion) + coalesce(prev_conversion, conversion)) / 2 - (r + p) / 2) AS mix_effect,
       (coalesce(conversion, prev_conversion) - coalesce(prev_conversion, conversion)) * (share + prev_share) / 2 AS rate_effect,
       r - p AS cohort_change
FROM pairs
