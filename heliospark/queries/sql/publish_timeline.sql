-- The archive documents with the stored events merged in, numbered newest first.
WITH fresh AS (
    SELECT DISTINCT ON (event_id) event_id, event_type,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS event_time, description, severity_score,
        'fresh' AS origin
    FROM stored_events
    ORDER BY event_id, event_time NULLS FIRST, event_type
), merged AS (
    FROM fresh
    UNION ALL
    SELECT event_id, event_type, event_time, description, severity_score, 'archive'
    FROM published_archive ANTI JOIN fresh USING (event_id)
)
SELECT *, row_number() OVER (ORDER BY coalesce(event_time, '') DESC, event_id) AS position
FROM merged
