SELECT DISTINCT id, user_id, session_id, event_name, event_time, item_id, received_time,
       CASE WHEN id IS NULL THEN 'null_id' WHEN session_id IS NULL THEN 'null_session'
            WHEN event_time IS NULL THEN 'null_time' ELSE 'unknown_name' END AS reason
FROM web_events
WHERE id IS NULL OR session_id IS NULL OR event_time IS NULL OR event_name IS NULL
   OR lower(trim(event_name)) NOT IN ('view_item', 'item_view', 'add_to_cart', 'checkout_start', 'login_start', 'login_success')
