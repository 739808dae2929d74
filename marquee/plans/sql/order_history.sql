-- Every order line of known buyers with tier, table and state names.
SELECT u.telegram_id, o.user_id, o.id AS order_id, o.ordered_at, o.total, o.status,
       d.id AS detail_id, tt.name AS tier_name,
       CASE tk.ticket_state_id WHEN 1 THEN 'active' WHEN 2 THEN 'used' WHEN 3 THEN 'cancelled'
            WHEN 4 THEN 'expired' WHEN 5 THEN 'pending' END AS ticket_state,
       dt.number AS table_number,
       CASE dt.table_type_id WHEN 1 THEN 'standard' WHEN 2 THEN 'vip' WHEN 3 THEN 'private' END AS table_type,
       CASE r.reservation_state_id WHEN 1 THEN 'pending' WHEN 2 THEN 'confirmed' WHEN 3 THEN 'cancelled'
            WHEN 4 THEN 'completed' END AS reservation_state,
       d.unit_price, d.discount,
       CAST((d.unit_price - d.discount) * d.quantity AS DECIMAL(20,2)) AS subtotal
FROM order_details d
JOIN venue_orders o ON o.id = d.order_id
JOIN users u ON u.id = o.user_id
LEFT JOIN tickets tk ON tk.id = d.ticket_id
LEFT JOIN type_tickets tt ON tt.id = tk.type_ticket_id
LEFT JOIN reservations r ON r.id = d.reservation_id
LEFT JOIN dico_tables dt ON dt.id = r.table_id
