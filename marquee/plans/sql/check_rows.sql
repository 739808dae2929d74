-- Row-level rule violations at 2025-01-01.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'email_format' AS rule, id AS record_id FROM users
   WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
  UNION ALL SELECT 'users', 'created_in_future', id FROM users WHERE created_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL SELECT 'users', 'length', id FROM users
   WHERE length(username) > 255 OR length(email) > 255 OR length(phone_number) > 50
  UNION ALL SELECT 'venue_events', 'time_range', id FROM venue_events WHERE start_time >= end_time
  UNION ALL SELECT 'venue_events', 'length', id FROM venue_events WHERE length(name) > 300
  UNION ALL SELECT 'type_tickets', 'override', id FROM type_tickets WHERE max_override <= available_quantity
  UNION ALL SELECT 'type_tickets', 'length', id FROM type_tickets WHERE length(name) > 200
  UNION ALL SELECT 'venue_orders', 'total_negative', id FROM venue_orders WHERE total < 0
  UNION ALL SELECT 'venue_orders', 'length', id FROM venue_orders WHERE length(status) > 20
  UNION ALL SELECT 'order_details', 'discount_negative', id FROM order_details WHERE discount < 0
  UNION ALL SELECT 'payments', 'amount_negative', id FROM payments WHERE amount < 0) v
