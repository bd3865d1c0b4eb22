-- The last delivery of each flare, ejection and storm as an event.
SELECT DISTINCT ON (event_type, event_id)
    event_id, event_type, event_time, description, severity_score
FROM event_deliveries
ORDER BY event_type, event_id, response_id DESC, record_pos DESC
