-- Events published or ongoing.
SELECT id, name, description, start_time, end_time
FROM venue_events WHERE event_state_id IN (2, 3)
