-- Subtotal of every order line.
SELECT id, order_id, CAST((unit_price - discount) * quantity AS DECIMAL(20,2)) AS subtotal
FROM order_details
