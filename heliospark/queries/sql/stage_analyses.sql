-- Typed analyses.
SELECT
    analysis_link,
    activityID AS cme_id,
    isMostAccurate AS is_most_accurate,
    CASE WHEN time21_5 SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ' AND time21_5 >= '0001'
        THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS time_21_5,
    latitude,
    longitude,
    halfAngle AS half_angle,
    speed,
    type,
    featureCode AS feature_code,
    imageType AS image_type,
    measurementTechnique AS measurement_technique,
    note,
    levelOfData AS level_of_data,
    tilt,
    minorHalfWidth AS minor_half_width,
    speedMeasuredAtHeight AS speed_measured_at_height,
    CASE WHEN submissionTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ'
        AND submissionTime >= '0001'
        THEN try_strptime(submissionTime, '%Y-%m-%dT%H:%MZ') END AS submission_time
FROM raw_cme_analyses
