-- The archive as built in full for what each run finds landed, compared with the one before.
WITH runs (run_no, landed_before) AS (
    VALUES (0, TIMESTAMP '-infinity'), (1, TIMESTAMP '2024-03-11'), (2, TIMESTAMP '2024-03-12'),
        (3, TIMESTAMP 'infinity')
), delivered AS (
    SELECT DISTINCT ON (run_no, event_type, event_id)
        run_no, event_id, event_type, event_time, description, severity_score
    FROM event_deliveries
    JOIN feed_responses USING (response_id)
    JOIN runs ON fetched_at < landed_before
    ORDER BY response_id DESC, record_pos DESC
), fresh AS (
    SELECT DISTINCT ON (run_no, event_id) run_no, event_id, event_type,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS event_time, description, severity_score
    FROM (
        FROM delivered
        UNION ALL
        FROM (SELECT run_no, stored_events.* FROM stored_events, runs)
        ANTI JOIN delivered USING (run_no, event_id, event_type)
    )
    ORDER BY event_time NULLS FIRST, event_type
), editions AS (
    FROM fresh
    UNION ALL
    FROM (
        SELECT run_no, event_id, event_type, event_time, description, severity_score
        FROM published_archive, runs
    )
    ANTI JOIN fresh USING (run_no, event_id)
)
SELECT later.*, CASE WHEN earlier.run_no IS NULL THEN 'added' ELSE 'revised' END AS change,
    earlier.event_time AS previous_time
FROM (FROM editions EXCEPT SELECT * REPLACE (run_no + 1 AS run_no) FROM editions) AS later
LEFT JOIN editions AS earlier
    ON earlier.run_no = later.run_no - 1 AND earlier.event_id = later.event_id
WHERE later.run_no > 0
