-- Definition 3's existing requested attributes, in request order, once each.
WITH x AS (SELECT 1)
SELECT event_id, user_id, step_name, timestamp, acquisition_source, device
FROM journey_events WHERE user_id IS NOT NULL
