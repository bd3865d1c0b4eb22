-- The reading to show with and without the live feed.
WITH choices AS (
    SELECT 'online' AS scenario, 'live' AS origin, * EXCLUDE (poll_id) FROM stream_live_outlook
    UNION ALL
    SELECT unnest(['online', 'offline']), 'snapshot', last_observed_time, last_kp_index, source,
        NULL, aurora_chance
    FROM aurora_outlook
)
SELECT DISTINCT ON (scenario) *,
    date_sub('minute', observed_time, TIMESTAMP '2024-03-12 18:00') AS age_minutes,
    (age_minutes <= 180) IS NOT TRUE AS is_stale
FROM choices
ORDER BY scenario, origin
