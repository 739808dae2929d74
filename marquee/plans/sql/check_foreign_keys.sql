-- Non-null references with no parent.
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
