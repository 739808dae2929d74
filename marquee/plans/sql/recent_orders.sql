-- Each user's five latest orders.
SELECT user_id, order_id, ordered_at, total, status, rank FROM (
  SELECT user_id, id AS order_id, ordered_at, total, status,
         CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ordered_at DESC, id DESC) AS INTEGER) AS rank
  FROM venue_orders) x
WHERE rank <= 5
