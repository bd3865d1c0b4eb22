-- The time from an event's start to its first notification, per type and month.
WITH issued AS (
    SELECT text AS sent_notifications, count(*) AS messages, min(issue_time) AS first_issued
    FROM (
        SELECT text, item ->> 'messageIssueTime' AS issue_text,
            try_strptime(issue_text, '%Y-%m-%dT%H:%MZ') AS issue_time
        FROM stored_objects
    )
    WHERE strftime(issue_time, '%Y-%m-%dT%H:%MZ') = issue_text
    GROUP BY text
)
SELECT event_type, date_trunc('month', started)::DATE AS month, count(*) AS events,
    count(first_issued) AS notified_events, coalesce(sum(messages), 0)::BIGINT AS notifications,
    avg(date_sub('minute', started, first_issued)) AS mean_minutes,
    max(date_sub('minute', started, first_issued)) AS max_minutes
FROM (
    SELECT 'FLR' AS event_type, begin_time AS started, sent_notifications FROM stage_flares
    UNION ALL SELECT 'CME', start_time, sent_notifications FROM stage_cmes
    UNION ALL SELECT 'GST', start_time, sent_notifications FROM stage_storms
)
LEFT JOIN issued USING (sent_notifications)
WHERE started IS NOT NULL
GROUP BY ALL
