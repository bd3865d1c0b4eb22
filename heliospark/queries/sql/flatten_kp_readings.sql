-- Every delivery of a Kp reading.
SELECT
    response_id,
    place[1] AS record_pos,
    row_key AS kp_id,
    parent_key AS gstID,
    item ->> 'observedTime' AS observedTime,
    try_cast(item ->> 'kpIndex' AS DOUBLE) AS kpIndex,
    item ->> 'source' AS source
FROM deliveries
WHERE table_name = 'raw_gst_kp_index'
