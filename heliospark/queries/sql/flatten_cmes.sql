-- Every delivery of an ejection.
SELECT
    response_id,
    place[1] AS record_pos,
    row_key AS activityID,
    item ->> 'catalog' AS catalog,
    item ->> 'startTime' AS startTime,
    coalesce(json_extract(item, 'instruments')::VARCHAR, 'null') AS instruments,
    item ->> 'sourceLocation' AS sourceLocation,
    try_cast(item ->> 'activeRegionNum' AS BIGINT) AS activeRegionNum,
    item ->> 'note' AS note,
    item ->> 'submissionTime' AS submissionTime,
    try_cast(item ->> 'versionId' AS INTEGER) AS versionId,
    item ->> 'link' AS link,
    nullif(json_extract(item, 'linkedEvents')::VARCHAR, 'null') AS linkedEvents,
    nullif(json_extract(item, 'sentNotifications')::VARCHAR, 'null') AS sentNotifications
FROM deliveries
WHERE table_name = 'raw_cme'
