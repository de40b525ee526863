-- Per UTC arrival day: events, events over an hour late, worst lateness in whole seconds.
WITH parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
ev AS (SELECT DISTINCT event_id, received_at, event_time FROM parsed)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS BIGINT) AS late_events,
       CAST(max(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0)) AS BIGINT) AS max_lateness_seconds
FROM ev GROUP BY 1
