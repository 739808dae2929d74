-- Tables with two or more live reservations.
SELECT table_id, COUNT(*) AS live_reservations, list_sort(list(id)) AS reservation_ids
FROM reservations WHERE reservation_state_id IS NULL OR reservation_state_id NOT IN (3, 4)
GROUP BY table_id HAVING COUNT(*) >= 2
