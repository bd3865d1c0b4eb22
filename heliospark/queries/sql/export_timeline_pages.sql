-- The row archive in pages of a thousand events, newest first.
SELECT place // 1000 + 1 AS page, (place % 1000)::INTEGER AS entry_pos,
    event_id, event_type, event_time, description,
    CASE WHEN isfinite(severity_score) THEN severity_score END AS severity_score
FROM (
    SELECT *, row_number() OVER (ORDER BY coalesce(event_time, '') DESC, event_id) - 1 AS place
    FROM current_archive
)
