-- Typed ejections.
SELECT
    activityID AS cme_id,
    catalog,
    CASE WHEN startTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ' AND startTime >= '0001'
        THEN try_strptime(startTime, '%Y-%m-%dT%H:%MZ') END AS start_time,
    instruments,
    sourceLocation AS source_location,
    activeRegionNum AS active_region_num,
    note,
    CASE WHEN submissionTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ'
        AND submissionTime >= '0001'
        THEN try_strptime(submissionTime, '%Y-%m-%dT%H:%MZ') END AS submission_time,
    versionId AS version_id,
    link,
    linkedEvents AS linked_events,
    sentNotifications AS sent_notifications
FROM raw_cme
