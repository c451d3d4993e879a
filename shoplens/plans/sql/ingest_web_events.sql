SELECT DISTINCT id, user_id, session_id, lower(trim(event_name)) AS event_name, event_time, item_id, received_time,
       CAST(event_time AS DATE) AS event_date
FROM web_events WHERE id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL AND event_name IS NOT NULL AND lower(trim(event_name)) IN ('view_item', 'item_view', 'add_to_cart', 'checkout_start', 'login_start', 'login_success')
