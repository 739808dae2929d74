-- Every violation once: row rules, keys, references and double bookings.
SELECT DISTINCT * FROM (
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
UNION ALL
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
UNION ALL
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'fk:type_user_id' AS rule, id AS record_id FROM users WHERE type_user_id IS NOT NULL AND type_user_id NOT BETWEEN 1 AND 2
  UNION ALL SELECT 'venue_events' AS table_name, 'fk:event_state_id' AS rule, id AS record_id FROM venue_events WHERE event_state_id IS NOT NULL AND event_state_id NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'dico_tables' AS table_name, 'fk:table_type_id' AS rule, id AS record_id FROM dico_tables WHERE table_type_id IS NOT NULL AND table_type_id NOT BETWEEN 1 AND 3
  UNION ALL SELECT 'dico_tables' AS table_name, 'fk:table_state_id' AS rule, id AS record_id FROM dico_tables WHERE table_state_id IS NOT NULL AND table_state_id NOT BETWEEN 1 AND 4
  UNION ALL SELECT 'type_tickets', 'fk:event_id', id FROM type_tickets x WHERE event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venue_events y WHERE y.id = x.event_id)
  UNION ALL SELECT 'table_prices', 'fk:table_id', id FROM table_prices x WHERE table_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dico_tables y WHERE y.id = x.table_id)
  UNION ALL SELECT 'table_prices', 'fk:event_id', id FROM table_prices x WHERE event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venue_events y WHERE y.id = x.event_id)
  UNION ALL SELECT 'venue_orders', 'fk:user_id', id FROM venue_orders x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
  UNION ALL SELECT 'reservations' AS table_name, 'fk:reservation_state_id' AS rule, id AS record_id FROM reservations WHERE reservation_state_id IS NOT NULL AND reservation_state_id NOT BETWEEN 1 AND 4
  UNION ALL SELECT 'reservations', 'fk:user_id', id FROM reservations x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
  UNION ALL SELECT 'reservations', 'fk:table_id', id FROM reservations x WHERE table_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dico_tables y WHERE y.id = x.table_id)
  UNION ALL SELECT 'reservations', 'fk:event_id', id FROM reservations x WHERE event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venue_events y WHERE y.id = x.event_id)
  UNION ALL SELECT 'tickets', 'fk:user_id', id FROM tickets x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id)
  UNION ALL SELECT 'tickets', 'fk:type_ticket_id', id FROM tickets x WHERE type_ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_tickets y WHERE y.id = x.type_ticket_id)
  UNION ALL SELECT 'tickets' AS table_name, 'fk:ticket_state_id' AS rule, id AS record_id FROM tickets WHERE ticket_state_id IS NOT NULL AND ticket_state_id NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'order_details', 'fk:order_id', id FROM order_details x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venue_orders y WHERE y.id = x.order_id)
  UNION ALL SELECT 'order_details', 'fk:ticket_id', id FROM order_details x WHERE ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets y WHERE y.id = x.ticket_id)
  UNION ALL SELECT 'order_details', 'fk:reservation_id', id FROM order_details x WHERE reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations y WHERE y.id = x.reservation_id)
  UNION ALL SELECT 'order_details', 'fk:type_ticket_id', id FROM order_details x WHERE type_ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_tickets y WHERE y.id = x.type_ticket_id)
  UNION ALL SELECT 'order_details', 'fk:table_id', id FROM order_details x WHERE table_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dico_tables y WHERE y.id = x.table_id)
  UNION ALL SELECT 'payments' AS table_name, 'fk:payment_method_id' AS rule, id AS record_id FROM payments WHERE payment_method_id IS NOT NULL AND payment_method_id NOT BETWEEN 1 AND 3
  UNION ALL SELECT 'payments', 'fk:order_id', id FROM payments x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venue_orders y WHERE y.id = x.order_id)) v
UNION ALL
SELECT 'reservations', 'double_booking', id FROM reservations WHERE (reservation_state_id IS NULL OR reservation_state_id NOT IN (3, 4)) AND table_id IN (SELECT table_id FROM reservations WHERE reservation_state_id IS NULL OR reservation_state_id NOT IN (3, 4) GROUP BY table_id HAVING COUNT(*) >= 2)) w
