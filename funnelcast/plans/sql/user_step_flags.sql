-- One row per user with a funnel-step event; one flag per step of definition 1.
SELECT user_id,
       bool_or(step_name = 'visit_landing') AS visit_landing,
       bool_or(step_name = 'view_product') AS view_product,
       bool_or(step_name = 'add_to_cart') AS add_to_cart,
       bool_or(step_name = 'enter_shipping') AS enter_shipping,
       bool_or(step_name = 'enter_payment') AS enter_payment,
       bool_or(step_name = 'complete_purchase') AS complete_purchase
FROM journey_events
WHERE user_id IS NOT NULL
  AND list_contains((SELECT step_order FROM funnel_definitions WHERE funnel_id = 1), step_name)
GROUP BY user_id
