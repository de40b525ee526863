-- Counts of the eight event-log problems that change funnel results.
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
ev AS (SELECT DISTINCT event_id, user_id, step_name, event_time, received_at, device, acquisition_source, country_code, signup_week FROM parsed),
checks AS (
    SELECT
      (SELECT count(*) FROM journey_events) - (SELECT count(*) FROM ev) AS repeated_delivery,
      count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
      count(*) FILTER (WHERE event_time IS NULL) AS no_event_time,
      count(*) FILTER (WHERE step_name NOT IN (SELECT step_name FROM steps)) AS non_funnel_step,
      count(*) FILTER (WHERE step_name NOT IN (SELECT step_name FROM steps)
                       AND replace(lower(regexp_replace(regexp_replace(step_name, '^\s+', ''), '\s+$', '')), '-', '_') IN (SELECT step_name FROM steps)) AS near_miss_step,
      count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_arrival,
      count(*) FILTER (WHERE epoch_us(received_at) < epoch_us(event_time)) AS early_arrival,
      count(*) FILTER (WHERE device IS NULL OR acquisition_source IS NULL OR country_code IS NULL OR signup_week IS NULL) AS null_attribute
    FROM ev
)
SELECT check_name, CAST(rows AS BIGINT) AS rows FROM checks
UNPIVOT (rows FOR check_name IN (repeated_delivery, null_user_id, no_event_time, non_funnel_step, near_miss_step,
                                 late_arrival, early_arrival, null_attribute))
