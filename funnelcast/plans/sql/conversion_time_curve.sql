-- Kaplan-Meier share of converters per whole minute since entry; open journeys end with the log.
WITH d AS (SELECT step_order FROM funnel_definitions WHERE funnel_id = 1),
parsed AS (
    SELECT user_id, step_name,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN epoch_us(try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                            ELSE timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS t
    FROM journey_events WHERE user_id IS NOT NULL
),
timed AS (SELECT * FROM parsed WHERE t <> 0),
entry AS (SELECT user_id, min(t) AS entered FROM timed WHERE step_name = (SELECT step_order[1] FROM d) GROUP BY 1),
users AS (
    SELECT entered, (SELECT min(t) FROM timed b WHERE b.user_id = e.user_id AND b.t >= e.entered
                     AND b.step_name = (SELECT step_order[len(step_order)] FROM d)) AS bought
    FROM entry e
),
durations AS (SELECT (coalesce(bought, (SELECT max(t) FROM timed)) - entered) // 60000000 AS minute, bought FROM users),
minutes AS (SELECT minute, count(*) AS n, count(bought) AS converted FROM durations GROUP BY 1),
risk AS (SELECT minute, converted, sum(n) OVER (ORDER BY minute DESC) AS at_risk FROM minutes)
SELECT CAST(minute AS BIGINT) AS minute, CAST(at_risk AS BIGINT) AS at_risk, CAST(converted AS BIGINT) AS converted,
       1 - product(1 - converted / CAST(at_risk AS DOUBLE)) OVER (ORDER BY minute) AS converted_share
FROM risk WHERE converted > 0
