-- The age of each source's latest reading.
SELECT source, observed_time, kp_index,
    date_sub('minute', observed_time, TIMESTAMP '2024-03-12 18:00') AS age_minutes,
    (age_minutes <= 180) IS NOT TRUE AS is_stale, last_polled_at
FROM (SELECT source, max(polled_at) AS last_polled_at FROM live_kp GROUP BY source)
LEFT JOIN (
    SELECT DISTINCT ON (source) * FROM valid_polls ORDER BY source, observed_time DESC, poll_id DESC
) USING (source)
WHERE source IS NOT NULL
