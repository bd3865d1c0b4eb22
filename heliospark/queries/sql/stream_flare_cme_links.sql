-- Ejections with the flares they name that began up to two hours before.
SELECT DISTINCT cme_id, flr_id, class_type, begin_time, start_time,
    date_sub('minute', begin_time, start_time) AS delay_minutes
FROM event_mentions
JOIN stage_cmes ON from_type = 'CME' AND cme_id = from_id
JOIN stage_flares ON flr_id = to_id
WHERE delay_minutes BETWEEN 0 AND 120
