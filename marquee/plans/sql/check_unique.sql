-- Rows breaking a primary or unique key.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'primary_key' AS rule, id AS record_id FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'venue_events' AS table_name, 'primary_key' AS rule, id AS record_id FROM venue_events WHERE id IN (SELECT id FROM venue_events GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'dico_tables' AS table_name, 'primary_key' AS rule, id AS record_id FROM dico_tables WHERE id IN (SELECT id FROM dico_tables GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'type_tickets' AS table_name, 'primary_key' AS rule, id AS record_id FROM type_tickets WHERE id IN (SELECT id FROM type_tickets GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'table_prices' AS table_name, 'primary_key' AS rule, id AS record_id FROM table_prices WHERE id IN (SELECT id FROM table_prices GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'venue_orders' AS table_name, 'primary_key' AS rule, id AS record_id FROM venue_orders WHERE id IN (SELECT id FROM venue_orders GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'reservations' AS table_name, 'primary_key' AS rule, id AS record_id FROM reservations WHERE id IN (SELECT id FROM reservations GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'tickets' AS table_name, 'primary_key' AS rule, id AS record_id FROM tickets WHERE id IN (SELECT id FROM tickets GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'order_details' AS table_name, 'primary_key' AS rule, id AS record_id FROM order_details WHERE id IN (SELECT id FROM order_details GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'payments' AS table_name, 'primary_key' AS rule, id AS record_id FROM payments WHERE id IN (SELECT id FROM payments GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'unique:email', id FROM users WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'unique:phone_number', id FROM users WHERE phone_number IN (SELECT phone_number FROM users WHERE phone_number IS NOT NULL GROUP BY phone_number HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'unique:telegram_id', id FROM users WHERE telegram_id IN (SELECT telegram_id FROM users WHERE telegram_id IS NOT NULL GROUP BY telegram_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'dico_tables', 'unique:number', id FROM dico_tables WHERE number IN (SELECT number FROM dico_tables WHERE number IS NOT NULL GROUP BY number HAVING COUNT(*) > 1)
  UNION ALL SELECT 'table_prices', 'unique:table_id,event_id', id FROM table_prices WHERE (table_id, event_id) IN (SELECT (table_id, event_id) FROM table_prices WHERE table_id IS NOT NULL AND event_id IS NOT NULL GROUP BY table_id, event_id HAVING COUNT(*) > 1)) v
