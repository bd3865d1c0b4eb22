-- The stored and the delivered rows of all seven raw tables, in one shape.
WITH stored(table_name, row_key, parent_key, time_text, label) AS (
    SELECT 'raw_flr', flrID, NULL, peakTime, NULL FROM raw_flr
    UNION ALL SELECT 'raw_cme', activityID, NULL, startTime, sourceLocation FROM raw_cme
    UNION ALL SELECT 'raw_cme_analyses', analysis_link, activityID, time21_5, type
        FROM raw_cme_analyses
    UNION ALL SELECT 'raw_cme_enlil', enlil_link, analysis_link, modelCompletionTime, NULL
        FROM raw_cme_enlil
    UNION ALL SELECT 'raw_cme_impacts', enlil_link, enlil_link, arrivalTime, location
        FROM raw_cme_impacts
    UNION ALL SELECT 'raw_gst', gstID, NULL, startTime, NULL FROM raw_gst
    UNION ALL SELECT 'raw_gst_kp_index', kp_id, gstID, observedTime, NULL FROM raw_gst_kp_index
)
SELECT *, NULL::DATE AS load_day, NULL::BIGINT AS response_id, NULL::INTEGER[] AS place FROM stored
UNION ALL
SELECT table_name, row_key, parent_key, item ->> time_field, item ->> label_field,
    load_day, response_id, place
FROM deliveries JOIN (VALUES
    ('raw_flr', 'peakTime', NULL),
    ('raw_cme', 'startTime', 'sourceLocation'),
    ('raw_cme_analyses', 'time21_5', 'type'),
    ('raw_cme_enlil', 'modelCompletionTime', NULL),
    ('raw_cme_impacts', 'arrivalTime', 'location'),
    ('raw_gst', 'startTime', NULL),
    ('raw_gst_kp_index', 'observedTime', NULL)
) AS shown(table_name, time_field, label_field) USING (table_name)
