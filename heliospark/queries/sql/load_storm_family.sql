-- Storms and their readings after loading.
WITH storms AS (
    SELECT DISTINCT ON (gstID) * EXCLUDE (record_pos)
    FROM (FROM raw_gst UNION ALL BY NAME FROM flatten_storms)
    ORDER BY gstID, response_id DESC NULLS LAST, record_pos DESC
), readings AS (
    SELECT DISTINCT ON (kp_id) * EXCLUDE (record_pos)
    FROM (FROM raw_gst_kp_index UNION ALL BY NAME FROM flatten_kp_readings)
    ORDER BY kp_id, response_id DESC NULLS LAST, record_pos DESC
)
SELECT gstID, startTime, submissionTime, versionId, storms.response_id AS storm_response_id,
    kp_id, observedTime, kpIndex, source, readings.response_id AS reading_response_id
FROM storms FULL JOIN readings USING (gstID)
