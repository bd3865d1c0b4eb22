-- Each event id with its connected component.
WITH RECURSIVE reach(event_id, origin) AS (
    SELECT event_id, event_id FROM stored_events
    UNION
    SELECT to_id, origin FROM reach JOIN event_arcs ON from_id = event_id WHERE origin < to_id
)
SELECT event_id, chain_id, count(*) OVER members AS chain_size,
    count(flrID) OVER members AS flares, count(activityID) OVER members AS cmes,
    count(gstID) OVER members AS storms
FROM (SELECT event_id, min(origin) AS chain_id FROM reach GROUP BY event_id)
LEFT JOIN raw_flr ON flrID = event_id
LEFT JOIN raw_cme ON activityID = event_id
LEFT JOIN raw_gst ON gstID = event_id
WINDOW members AS (PARTITION BY chain_id)
