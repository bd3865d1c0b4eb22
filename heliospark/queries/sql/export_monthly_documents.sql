-- The row archive by month, numbered newest first.
SELECT event_month,
    row_number() OVER (PARTITION BY event_month ORDER BY coalesce(event_time, '') DESC, event_id)
        AS position,
    event_id, event_type, event_time, description,
    CASE WHEN isfinite(severity_score) THEN severity_score END AS severity_score
FROM current_archive
