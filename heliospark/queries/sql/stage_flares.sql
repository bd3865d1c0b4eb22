-- Typed flares.
SELECT
    flrID AS flr_id,
    catalog,
    CASE WHEN beginTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ' AND beginTime >= '0001'
        THEN try_strptime(beginTime, '%Y-%m-%dT%H:%MZ') END AS begin_time,
    CASE WHEN peakTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ' AND peakTime >= '0001'
        THEN try_strptime(peakTime, '%Y-%m-%dT%H:%MZ') END AS peak_time,
    CASE WHEN endTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ' AND endTime >= '0001'
        THEN try_strptime(endTime, '%Y-%m-%dT%H:%MZ') END AS end_time,
    classType AS class_type,
    left(classType, 1) AS flare_class,
    CASE WHEN classType[2:] SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        THEN try_cast(classType[2:] AS DOUBLE) END AS flare_magnitude,
    sourceLocation AS source_location,
    activeRegionNum AS active_region_num,
    note,
    CASE WHEN submissionTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ'
        AND submissionTime >= '0001'
        THEN try_strptime(submissionTime, '%Y-%m-%dT%H:%MZ') END AS submission_time,
    versionId AS version_id,
    link,
    instruments,
    linkedEvents AS linked_events,
    sentNotifications AS sent_notifications
FROM raw_flr
