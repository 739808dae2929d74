-- Orders awaiting approval with the buyer's name.
SELECT o.id AS order_id, o.total, o.ordered_at, u.username
FROM venue_orders o JOIN users u ON u.id = o.user_id
WHERE o.status = 'pending'
