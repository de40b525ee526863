-- One row per visit: events of a user with no pause of more than 1800 seconds between them.
WITH parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
steps AS (
    SELECT unnest(step_order) AS step_name, generate_subscripts(step_order, 1) AS depth
    FROM funnel_definitions WHERE funnel_id = 1
),
clean AS (SELECT DISTINCT event_id, user_id, step_name, event_time FROM parsed WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
marked AS (
    SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000, true) AS begins
    FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session FROM marked)
SELECT n.user_id, min(n.event_time) AS session_start, max(n.event_time) AS session_end,
       (epoch_us(max(n.event_time)) - epoch_us(min(n.event_time))) / 1e6 AS duration_seconds,
       count(*) AS events, first(n.step_name ORDER BY n.event_time, n.event_id) AS entry_step,
       last(n.step_name ORDER BY n.event_time, n.event_id) AS exit_step, max_by(s.step_name, s.depth) AS deepest_step
FROM numbered n LEFT JOIN steps s ON s.step_name = n.step_name
GROUP BY n.user_id, n.session
