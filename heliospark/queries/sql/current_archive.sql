-- Each archived id's last entry, with its parsed time and its month.
SELECT DISTINCT ON (event_id) * EXCLUDE (entry_no),
    CASE WHEN event_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d'
        AND event_time >= '0001' THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END
            AS parsed_time,
    coalesce(strftime(parsed_time, '%Y-%m'), 'unknown') AS event_month
FROM archive_events
WHERE event_id <> ''
ORDER BY event_id, entry_no DESC
