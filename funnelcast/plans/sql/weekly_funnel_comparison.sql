-- Each weekly entry cohort's step conversion beside the previous week's cohort.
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
entry AS (SELECT p.user_id, date_trunc('week', min(p.event_time))::DATE AS week_start FROM parsed p
         WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL AND p.step_name = (SELECT step_name FROM steps WHERE step_index = 0)
         GROUP BY p.user_id),
reach AS (
    SELECT DISTINCT e.user_id, s.step_index
    FROM journey_events e JOIN steps s ON e.step_name = s.step_name
    WHERE e.user_id IS NOT NULL
),
cr AS (SELECT e.week_start, r.user_id, r.step_index FROM entry e JOIN reach r ON r.user_id = e.user_id),
wreached AS (SELECT w.week_start, s.step_index, s.step_name, count(cr.user_id) AS k
          FROM (SELECT DISTINCT week_start FROM entry) w CROSS JOIN steps s
          LEFT JOIN cr ON cr.week_start = w.week_start AND cr.step_index = s.step_index
          GROUP BY w.week_start, s.step_index, s.step_name),
wcont AS (SELECT a.week_start, a.step_index, count(*) AS c FROM cr a JOIN cr b
          ON a.user_id = b.user_id AND b.step_index = a.step_index + 1 GROUP BY a.week_start, a.step_index),
wsteps AS (SELECT r.week_start, r.step_index, r.step_name, r.k AS users_reached,
          CASE WHEN r.step_index = n.n - 1 THEN CAST(1.0 AS DOUBLE) WHEN r.k = 0 THEN CAST(0.0 AS DOUBLE)
               ELSE CAST(coalesce(c.c, 0) AS DOUBLE) / r.k END AS step_conversion
          FROM wreached r CROSS JOIN n LEFT JOIN wcont c ON c.week_start = r.week_start AND c.step_index = r.step_index)
SELECT w.week_start, CAST(w.step_index AS INTEGER) AS step_index, w.step_name, CAST(w.users_reached AS BIGINT) AS users_reached,
       w.step_conversion, p.step_conversion AS prev_step_conversion, w.step_conversion - p.step_conversion AS change
FROM wsteps w LEFT JOIN wsteps p ON p.step_index = w.step_index AND p.week_start = w.week_start - INTERVAL 7 DAY
