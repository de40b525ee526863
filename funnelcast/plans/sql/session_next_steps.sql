-- The event that follows each event within a visit, with its median delay; null where the visit ends.
WITH parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
clean AS (SELECT DISTINCT event_id, user_id, step_name, event_time FROM parsed WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
marked AS (
    SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000, true) AS begins
    FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session FROM marked),
moves AS (
    SELECT user_id, step_name, lead(step_name) OVER w AS next_step_name,
           epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS micros
    FROM numbered WINDOW w AS (PARTITION BY user_id, session ORDER BY event_time, event_id)
)
SELECT step_name, next_step_name, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY step_name) AS share, quantile_disc(micros, 0.5) / 1e6 AS median_seconds
FROM moves GROUP BY step_name, next_step_name
