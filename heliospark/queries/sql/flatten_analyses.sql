-- Every delivery of an analysis.
SELECT
    response_id,
    place[1] AS record_pos,
    place[2] AS analysis_pos,
    row_key AS analysis_link,
    parent_key AS activityID,
    try_cast(item ->> 'isMostAccurate' AS BOOLEAN) AS isMostAccurate,
    item ->> 'time21_5' AS time21_5,
    try_cast(item ->> 'latitude' AS DOUBLE) AS latitude,
    try_cast(item ->> 'longitude' AS DOUBLE) AS longitude,
    try_cast(item ->> 'halfAngle' AS DOUBLE) AS halfAngle,
    try_cast(item ->> 'speed' AS DOUBLE) AS speed,
    item ->> 'type' AS type,
    item ->> 'featureCode' AS featureCode,
    item ->> 'imageType' AS imageType,
    item ->> 'measurementTechnique' AS measurementTechnique,
    item ->> 'note' AS note,
    try_cast(item ->> 'levelOfData' AS DOUBLE) AS levelOfData,
    try_cast(item ->> 'tilt' AS DOUBLE) AS tilt,
    try_cast(item ->> 'minorHalfWidth' AS DOUBLE) AS minorHalfWidth,
    try_cast(item ->> 'speedMeasuredAtHeight' AS DOUBLE) AS speedMeasuredAtHeight,
    item ->> 'submissionTime' AS submissionTime
FROM deliveries
WHERE table_name = 'raw_cme_analyses'
