-- Typed Kp readings.
SELECT
    kp_id,
    gstID AS gst_id,
    CASE WHEN observedTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ'
        AND observedTime >= '0001'
        THEN try_strptime(observedTime, '%Y-%m-%dT%H:%MZ') END AS observed_time,
    kpIndex AS kp_index,
    source
FROM raw_gst_kp_index
