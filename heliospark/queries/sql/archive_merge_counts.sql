-- The size of merging the stored events into the row archive.
SELECT
    (SELECT count(*) FROM stored_events) AS fresh_rows,
    (SELECT count(*) FROM archive_events) AS archive_rows,
    (SELECT count(*) FROM archive_events WHERE coalesce(event_id, '') = '') AS invalid_rows,
    (SELECT count(*) - count(DISTINCT event_id) FROM archive_events WHERE event_id <> '')
        AS repeated_rows,
    count(*) FILTER (kept.event_id IS NULL) AS added_ids,
    count(*) FILTER (kept.event_id = fresh.event_id) AS replaced_ids,
    count(*) FILTER (fresh.event_id IS NULL) AS kept_ids,
    count(*) AS merged_rows
FROM (SELECT DISTINCT event_id FROM stored_events) AS fresh
FULL JOIN current_archive AS kept ON kept.event_id = fresh.event_id
