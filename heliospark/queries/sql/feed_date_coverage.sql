-- The responses whose range holds each date of a feed.
WITH days AS (
    SELECT feed, unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM feed_responses
    WHERE start_date <= end_date
    GROUP BY feed
), judged AS (
    SELECT *, verdict = 'accepted' AS is_accepted
    FROM feed_responses JOIN validate_feed_responses USING (response_id, feed)
)
SELECT days.feed, day, count(response_id) AS responses,
    count(*) FILTER (is_accepted) AS accepted_responses,
    max(fetched_at) FILTER (is_accepted) AS last_accepted_at,
    accepted_responses = 0 AS needs_fetch
FROM days LEFT JOIN judged ON days.feed = judged.feed AND day BETWEEN start_date AND end_date
GROUP BY days.feed, day
