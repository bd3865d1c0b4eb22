-- Delivered events that start from 2024-02-27 through 2024-03-05.
SELECT response_id, record_pos, feed, event_id,
    try_strptime(start_text, '%Y-%m-%dT%H:%MZ') AS start_time
FROM delivered_events
WHERE strftime(start_time, '%Y-%m-%dT%H:%MZ') = start_text
    AND start_time::DATE BETWEEN DATE '2024-02-27' AND DATE '2024-03-05'
