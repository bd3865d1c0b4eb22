-- Every id that a stored event names, repeats included.
SELECT from_type, from_id, item ->> 'activityID' AS to_id
FROM (
    SELECT 'FLR' AS from_type, flrID AS from_id, linkedEvents AS text FROM raw_flr
    UNION ALL SELECT 'CME', activityID, linkedEvents FROM raw_cme
    UNION ALL SELECT 'GST', gstID, linkedEvents FROM raw_gst
)
JOIN stored_objects USING (text)
WHERE json_type(item, '$.activityID') = 'VARCHAR'
