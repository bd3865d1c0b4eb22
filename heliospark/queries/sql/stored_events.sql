-- Stored flares, ejections and storms as events.
SELECT flr_id AS event_id, 'FLR' AS event_type, peak_time AS event_time,
    format('Class {} solar flare', class_type) AS description, flare_magnitude AS severity_score
FROM stage_flares
UNION ALL
SELECT cme_id, 'CME', start_time,
    concat_ws(' from ', 'Coronal mass ejection', nullif(source_location, '')), NULL
FROM stage_cmes
UNION ALL
SELECT gst_id, 'GST', start_time, 'Geomagnetic storm', NULL FROM stage_storms
