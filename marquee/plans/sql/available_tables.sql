-- Free tables of every open event with that event's price.
SELECT e.id AS event_id, t.id AS table_id, t.number, t.capacity,
       CASE t.table_type_id WHEN 1 THEN 'standard' WHEN 2 THEN 'vip' WHEN 3 THEN 'private' END AS table_type,
       p.id AS price_id, p.price
FROM venue_events e
CROSS JOIN dico_tables t
LEFT JOIN table_prices p ON p.table_id = t.id AND p.event_id = e.id
WHERE e.event_state_id IN (2, 3) AND t.table_state_id = 1
