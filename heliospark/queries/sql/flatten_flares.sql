-- Every delivery of a flare.
SELECT
    response_id,
    place[1] AS record_pos,
    row_key AS flrID,
    item ->> 'catalog' AS catalog,
    coalesce(json_extract(item, 'instruments')::VARCHAR, 'null') AS instruments,
    item ->> 'beginTime' AS beginTime,
    item ->> 'peakTime' AS peakTime,
    item ->> 'endTime' AS endTime,
    item ->> 'classType' AS classType,
    item ->> 'sourceLocation' AS sourceLocation,
    try_cast(item ->> 'activeRegionNum' AS BIGINT) AS activeRegionNum,
    item ->> 'note' AS note,
    item ->> 'submissionTime' AS submissionTime,
    try_cast(item ->> 'versionId' AS INTEGER) AS versionId,
    item ->> 'link' AS link,
    nullif(json_extract(item, 'linkedEvents')::VARCHAR, 'null') AS linkedEvents,
    nullif(json_extract(item, 'sentNotifications')::VARCHAR, 'null') AS sentNotifications
FROM deliveries
WHERE table_name = 'raw_flr'
