-- The first publication with only the delivered events merged in.
WITH fresh AS (
    SELECT DISTINCT ON (event_id) event_id, event_type,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS event_time, description, severity_score
    FROM feed_events
    WHERE event_id <> ''
    ORDER BY event_id, event_time NULLS FIRST, event_type
), restored AS (
    SELECT event_id, event_type, event_time, description, severity_score
    FROM publish_timeline
    WHERE event_id <> ''
)
SELECT *, event_id IN (SELECT event_id FROM restored) AS was_restored, true AS is_fresh
FROM fresh
UNION ALL
SELECT *, true, false
FROM restored ANTI JOIN fresh USING (event_id)
