-- Events per day and type after loading.
SELECT event_time::DATE AS day, event_type, count(*) AS events FROM loaded_events GROUP BY ALL
