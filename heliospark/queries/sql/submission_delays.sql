-- Exact quantiles of the submission delay per type and month.
WITH grouped AS (
    SELECT event_type, date_trunc('month', started)::DATE AS month, count(*) AS events,
        list_sort(list(date_sub('minute', started, submission_time))) AS delays,
        count(*) FILTER (submission_time > started::DATE + INTERVAL '7 days 6 hours')
            AS missed_events
    FROM (
        SELECT 'FLR' AS event_type, begin_time AS started, submission_time FROM stage_flares
        UNION ALL SELECT 'CME', start_time, submission_time FROM stage_cmes
        UNION ALL SELECT 'GST', start_time, submission_time FROM stage_storms
    )
    WHERE started IS NOT NULL AND submission_time IS NOT NULL
    GROUP BY ALL
)
SELECT event_type, month, events, delays[(events + 1) // 2] AS median_minutes,
    delays[(9 * events + 9) // 10] AS p90_minutes, delays[events] AS max_minutes, missed_events
FROM grouped
