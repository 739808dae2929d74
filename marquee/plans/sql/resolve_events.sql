-- Each typed event name resolved to its lowest-id match.
WITH texts AS (SELECT DISTINCT json_extract_string(args, '$.event_name') AS search_text
               FROM tool_calls WHERE json_extract_string(args, '$.event_name') IS NOT NULL),
m AS (SELECT s.search_text, COUNT(e.id) AS match_count, MIN(e.id) AS event_id
      FROM texts s LEFT JOIN venue_events e ON e.name ILIKE '%' || s.search_text || '%'
      GROUP BY s.search_text)
SELECT m.search_text, m.match_count, m.event_id, e.name, e.description, e.start_time, e.end_time
FROM m LEFT JOIN venue_events e ON e.id = m.event_id
