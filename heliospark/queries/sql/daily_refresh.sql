-- The archive documents with the loaded events merged in.
WITH fresh AS (
    SELECT DISTINCT ON (event_id) event_id, event_type,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS event_time, description, severity_score, origin
    FROM loaded_events
    ORDER BY event_id, event_time NULLS FIRST, event_type
)
FROM fresh
UNION ALL
SELECT event_id, event_type, event_time, description, severity_score, 'archive'
FROM published_archive ANTI JOIN fresh USING (event_id)
