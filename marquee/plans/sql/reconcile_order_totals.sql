-- Orders whose stored total differs from their lines.
SELECT order_id, user_id, stored_total, line_total,
       CAST(stored_total - line_total AS DECIMAL(21,2)) AS difference FROM (
  SELECT o.id AS order_id, o.user_id, o.total AS stored_total,
         CAST(COALESCE(l.line_total, 0) AS DECIMAL(20,2)) AS line_total
  FROM venue_orders o
  LEFT JOIN (SELECT order_id, SUM((unit_price - discount) * quantity) AS line_total
             FROM order_details GROUP BY order_id) l ON l.order_id = o.id) x
WHERE stored_total <> line_total
