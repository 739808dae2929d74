-- Stored total next to the sum of the lines.
SELECT o.id AS order_id, o.total AS stored_total,
       CAST(COALESCE(l.line_total, 0) AS DECIMAL(20,2)) AS line_total,
       COALESCE(l.line_count, 0) AS line_count
FROM venue_orders o
LEFT JOIN (SELECT order_id, SUM((unit_price - discount) * quantity) AS line_total, COUNT(*) AS line_count
           FROM order_details GROUP BY order_id) l ON l.order_id = o.id
