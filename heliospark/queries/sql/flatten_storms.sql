-- Every delivery of a storm.
SELECT
    response_id,
    place[1] AS record_pos,
    row_key AS gstID,
    item ->> 'startTime' AS startTime,
    item ->> 'link' AS link,
    nullif(json_extract(item, 'linkedEvents')::VARCHAR, 'null') AS linkedEvents,
    item ->> 'submissionTime' AS submissionTime,
    try_cast(item ->> 'versionId' AS INTEGER) AS versionId,
    nullif(json_extract(item, 'sentNotifications')::VARCHAR, 'null') AS sentNotifications
FROM deliveries
WHERE table_name = 'raw_gst'
