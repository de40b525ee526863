-- The ten users with the most distinct events.
WITH ev AS (SELECT DISTINCT event_id, user_id, step_name FROM journey_events WHERE user_id IS NOT NULL),
per AS (SELECT user_id, count(*) AS events, count(DISTINCT step_name) AS distinct_steps FROM ev GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, CAST(events AS BIGINT) AS events,
       CAST(events AS DOUBLE) / (SELECT count(*) FROM ev) AS share, CAST(distinct_steps AS BIGINT) AS distinct_steps
FROM per ORDER BY events DESC, user_id LIMIT 10
