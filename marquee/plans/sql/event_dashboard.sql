-- One sales line per event.
WITH sold AS (SELECT type_ticket_id, COUNT(*) AS sold FROM tickets WHERE ticket_state_id <> 3 GROUP BY 1),
tiers AS (SELECT t.event_id, COUNT(*) AS tier_count,
                 SUM(COALESCE(t.max_override, t.available_quantity)) AS capacity,
                 SUM(COALESCE(s.sold, 0)) AS sold
          FROM type_tickets t LEFT JOIN sold s ON s.type_ticket_id = t.id
          WHERE t.event_id IS NOT NULL GROUP BY t.event_id),
live AS (SELECT event_id, COUNT(*) AS n FROM reservations WHERE reservation_state_id IN (1, 2)
         AND event_id IS NOT NULL GROUP BY 1),
eo AS (SELECT tt.event_id, d.order_id FROM order_details d JOIN tickets tk ON tk.id = d.ticket_id
       JOIN type_tickets tt ON tt.id = tk.type_ticket_id WHERE tt.event_id IS NOT NULL
       UNION
       SELECT r.event_id, d.order_id FROM order_details d JOIN reservations r ON r.id = d.reservation_id
       WHERE r.event_id IS NOT NULL),
col AS (SELECT eo.event_id, SUM(p.amount) AS collected FROM eo
        JOIN payments p ON p.order_id = eo.order_id AND p.status = 'verified' GROUP BY 1)
SELECT e.id AS event_id, e.name, e.event_state_id,
       COALESCE(t.tier_count, 0) AS tier_count, CAST(COALESCE(t.capacity, 0) AS BIGINT) AS capacity,
       CAST(COALESCE(t.sold, 0) AS BIGINT) AS sold,
       CAST(COALESCE(t.capacity, 0) - COALESCE(t.sold, 0) AS BIGINT) AS remaining,
       COALESCE(l.n, 0) AS live_reservations,
       CAST(COALESCE(c.collected, 0) AS DECIMAL(38,2)) AS collected
FROM venue_events e LEFT JOIN tiers t ON t.event_id = e.id LEFT JOIN live l ON l.event_id = e.id
LEFT JOIN col c ON c.event_id = e.id
