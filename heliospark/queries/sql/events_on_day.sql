-- The events of 2024-02-21, numbered newest first.
SELECT event_id, event_type, parsed_time AS event_time, description, severity_score,
    row_number() OVER (ORDER BY parsed_time DESC, event_id) AS position
FROM current_archive
WHERE parsed_time::DATE = DATE '2024-02-21'
