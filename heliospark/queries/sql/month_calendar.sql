-- A cell for every day of every month that the archive spans.
WITH days AS (
    SELECT unnest(generate_series(date_trunc('month', first_day), last_day(latest_day),
        INTERVAL 1 DAY))::DATE AS day
    FROM archive_summary
)
SELECT day, date_trunc('month', day)::DATE AS month, isodow(day)::INTEGER AS weekday,
    coalesce(events, 0) AS events, coalesce(flares, 0) AS flares, coalesce(cmes, 0) AS cmes,
    coalesce(storms, 0) AS storms,
    coalesce(sum(events) OVER (PARTITION BY month), 0)::BIGINT AS month_events
FROM days LEFT JOIN daily_event_counts USING (day)
