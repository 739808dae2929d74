-- Per order: payments, verified and pending money, balance.
SELECT o.id AS order_id, o.total, COALESCE(p.n, 0) AS payment_count,
       CAST(COALESCE(p.v, 0) AS DECIMAL(20,2)) AS verified_paid,
       CAST(COALESCE(p.pe, 0) AS DECIMAL(20,2)) AS pending_paid,
       CAST(o.total - COALESCE(p.v, 0) AS DECIMAL(21,2)) AS balance
FROM venue_orders o
LEFT JOIN (SELECT order_id, COUNT(*) AS n,
                  SUM(CASE WHEN status = 'verified' THEN amount END) AS v,
                  SUM(CASE WHEN status = 'pending' THEN amount END) AS pe
           FROM payments GROUP BY order_id) p ON p.order_id = o.id
