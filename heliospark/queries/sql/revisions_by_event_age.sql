-- New and revised events by their age on the day of the load.
WITH per_load AS (
    SELECT DISTINCT ON (feed, event_id, end_date) feed, event_id, end_date,
        try_strptime(start_text, '%Y-%m-%dT%H:%MZ') AS started,
        CASE WHEN strftime(started, '%Y-%m-%dT%H:%MZ') = start_text
            THEN (end_date - started::DATE)::INTEGER END AS age_days,
        json_array(version_id, submission_time, event_time, class_type, source_location)::VARCHAR
            AS state
    FROM delivered_events JOIN feed_responses USING (response_id, feed)
    ORDER BY response_id DESC, record_pos DESC
)
SELECT feed, age_days, count(*) AS events, count(*) FILTER (earlier IS NULL) AS new_events,
    count(*) FILTER (earlier <> state) AS revised_events
FROM (
    SELECT *, lag(state) OVER (PARTITION BY feed, event_id ORDER BY end_date) AS earlier
    FROM per_load
)
GROUP BY feed, age_days
