-- Each type's events per day and over the trailing 27 days.
WITH counted AS (
    SELECT event_type, parsed_time::DATE AS day, count(*) AS n
    FROM current_archive
    WHERE event_type IN ('FLR', 'CME', 'GST')
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counted
)
SELECT event_type, day, coalesce(n, 0) AS events,
    coalesce(sum(n) OVER rotation, 0)::BIGINT AS events_27d,
    events_27d / count(*) OVER rotation AS mean_27d
FROM (SELECT unnest(['FLR', 'CME', 'GST']) AS event_type, day FROM days)
LEFT JOIN counted USING (event_type, day)
WINDOW rotation AS (PARTITION BY event_type ORDER BY day RANGE INTERVAL 26 DAYS PRECEDING)
