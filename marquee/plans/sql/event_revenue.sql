-- Per event: orders, tickets, reservations and verified money.
WITH et AS (
  SELECT tt.event_id, tk.id AS ticket_id FROM tickets tk
  JOIN type_tickets tt ON tt.id = tk.type_ticket_id WHERE tt.event_id IS NOT NULL),
tl AS (SELECT et.event_id, d.order_id, et.ticket_id FROM order_details d JOIN et ON et.ticket_id = d.ticket_id),
vp AS (SELECT id, order_id, amount FROM payments WHERE status = 'verified'),
eo AS (SELECT event_id, order_id FROM tl
       UNION
       SELECT r.event_id, d.order_id FROM order_details d JOIN reservations r ON r.id = d.reservation_id
       WHERE r.event_id IS NOT NULL),
agg AS (
  SELECT e.id AS event_id, e.name,
    (SELECT COUNT(DISTINCT tl.order_id) FROM tl JOIN venue_orders o ON o.id = tl.order_id WHERE tl.event_id = e.id) AS total_orders,
    (SELECT COUNT(DISTINCT ticket_id) FROM et WHERE et.event_id = e.id) AS tickets_sold,
    (SELECT COUNT(DISTINCT r.id) FROM reservations r WHERE r.event_id = e.id) AS tables_reserved,
    (SELECT SUM(vp.amount) FROM tl JOIN vp ON vp.order_id = tl.order_id WHERE tl.event_id = e.id) AS raw_paid,
    (SELECT SUM(vp.amount) FROM eo JOIN vp ON vp.order_id = eo.order_id WHERE eo.event_id = e.id) AS collected
  FROM venue_events e)
SELECT event_id, name, total_orders, tickets_sold, tables_reserved,
       CAST(COALESCE(raw_paid * GREATEST(tables_reserved, 1), 0) AS DECIMAL(38,2)) AS collected_as_written,
       CAST(COALESCE(collected, 0) AS DECIMAL(38,2)) AS collected
FROM agg
