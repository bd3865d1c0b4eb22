-- Archived events per day.
SELECT parsed_time::DATE AS day, count(*) AS events,
    count(*) FILTER (event_type = 'FLR') AS flares,
    count(*) FILTER (event_type = 'CME') AS cmes,
    count(*) FILTER (event_type = 'GST') AS storms
FROM current_archive
GROUP BY ALL
