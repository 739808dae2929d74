-- First 06:00 strictly after the booking time.
SELECT id, reserved_at,
       CAST(CAST(reserved_at - INTERVAL 6 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 30 HOUR AS deadline
FROM reservations
