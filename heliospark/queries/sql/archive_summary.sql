-- The archive's size and span.
SELECT count(*) AS events, count(*) - count(parsed_time) AS undated_events,
    min(parsed_time)::DATE AS first_day, max(parsed_time)::DATE AS latest_day,
    count(DISTINCT parsed_time::DATE) AS active_days
FROM current_archive
