-- Tiers of an event with tickets left.
SELECT t.event_id, t.id AS type_ticket_id, t.name, t.price,
       COALESCE(t.max_override, t.available_quantity) AS capacity,
       COALESCE(t.max_override, t.available_quantity) - COALESCE(s.sold, 0) AS remaining
FROM type_tickets t
LEFT JOIN (SELECT type_ticket_id, COUNT(*) AS sold FROM tickets
           WHERE ticket_state_id <> 3 GROUP BY type_ticket_id) s
  ON s.type_ticket_id = t.id
WHERE t.event_id IS NOT NULL
  AND COALESCE(t.max_override, t.available_quantity) - COALESCE(s.sold, 0) > 0
