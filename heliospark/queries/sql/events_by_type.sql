-- The archive's ejections and storms.
SELECT event_id, event_type, parsed_time AS event_time, description, severity_score
FROM current_archive
WHERE event_type IN ('CME', 'GST')
