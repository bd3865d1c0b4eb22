-- Each storm with its nearest linked flare, by breadth-first search.
WITH RECURSIVE reach(gst_id, event_id, hops) USING KEY (gst_id, event_id) AS (
    SELECT gstID, gstID, 0 FROM raw_gst
    UNION ALL
    SELECT DISTINCT reach.gst_id, to_id, reach.hops + 1
    FROM reach JOIN event_arcs ON from_id = reach.event_id
    ANTI JOIN recurring.reach AS seen ON seen.gst_id = reach.gst_id AND seen.event_id = to_id
), nearest AS (
    SELECT DISTINCT ON (gst_id) gst_id, hops, flr_id, class_type, peak_time
    FROM reach JOIN stage_flares ON flr_id = event_id
    ORDER BY gst_id, hops, flr_id
)
SELECT gst_id, hops, flr_id, class_type, date_sub('minute', peak_time, start_time) AS delay_minutes
FROM stage_storms LEFT JOIN nearest USING (gst_id)
