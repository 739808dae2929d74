-- Tables per event by type, capacity and that event's price.
SELECT e.id AS event_id, t.table_type_id, t.capacity, p.price, COUNT(*) AS tables
FROM venue_events e
CROSS JOIN dico_tables t
LEFT JOIN table_prices p ON p.table_id = t.id AND p.event_id = e.id
GROUP BY e.id, t.table_type_id, t.capacity, p.price
