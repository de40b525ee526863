-- Per user: exact step flags of definition 1 and the first-touch row.
WITH parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(e.timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(e.timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN e.timestamp
                                                   ELSE e.timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
    FROM journey_events e
),
ft AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY event_time IS NULL, event_time, event_id) AS rn
        FROM parsed p WHERE p.user_id IS NOT NULL
    ) WHERE rn = 1
),
flags AS (SELECT user_id,
       bool_or(step_name = 'visit_landing') AS visit_landing, bool_or(step_name = 'view_product') AS view_product,
       bool_or(step_name = 'add_to_cart') AS add_to_cart, bool_or(step_name = 'enter_shipping') AS enter_shipping,
       bool_or(step_name = 'enter_payment') AS enter_payment, bool_or(step_name = 'complete_purchase') AS complete_purchase
       FROM journey_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT f.user_id, f.visit_landing, f.view_product, f.add_to_cart, f.enter_shipping, f.enter_payment, f.complete_purchase,
       ft.step_name AS first_step_name, ft.event_time AS first_event_time, ft.device, ft.acquisition_source,
       ft.country_code, ft.signup_week
FROM flags f JOIN ft ON ft.user_id = f.user_id
