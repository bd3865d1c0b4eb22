-- All events, numbered newest first.
SELECT *, row_number() OVER (ORDER BY event_time DESC NULLS LAST, event_id, event_type) AS position
FROM stored_events
