-- The top-level records of accepted responses, in one shape.
SELECT 'FLR' AS feed, response_id, record_pos, flrID AS event_id, beginTime AS start_text,
    peakTime AS event_time, versionId AS version_id, submissionTime AS submission_time,
    classType AS class_type, sourceLocation AS source_location
FROM flatten_flares
UNION ALL
SELECT 'CME', response_id, record_pos, activityID, startTime, startTime, versionId,
    submissionTime, NULL, sourceLocation
FROM flatten_cmes
UNION ALL
SELECT 'GST', response_id, record_pos, gstID, startTime, startTime, versionId,
    submissionTime, NULL, NULL
FROM flatten_storms
