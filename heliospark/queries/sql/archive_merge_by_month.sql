-- The row archive with the stored events merged in, and what that changed.
WITH fresh AS (
    SELECT DISTINCT ON (event_id) event_id, event_type,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS event_time, description, severity_score
    FROM stored_events
    ORDER BY event_id, event_time NULLS FIRST, event_type
)
SELECT fresh.*, coalesce(left(fresh.event_time, 7), 'unknown') AS event_month,
    kept.event_month AS previous_month,
    CASE WHEN kept.event_id IS NULL THEN 'added'
        WHEN (fresh.event_type, fresh.event_time, fresh.description, fresh.severity_score)
            IS NOT DISTINCT FROM (kept.event_type, kept.event_time, kept.description,
                kept.severity_score)
            THEN 'unchanged'
        ELSE 'revised' END AS change
FROM fresh LEFT JOIN current_archive AS kept ON kept.event_id = fresh.event_id
UNION ALL
SELECT * EXCLUDE (parsed_time), event_month, 'kept'
FROM current_archive ANTI JOIN fresh USING (event_id)
