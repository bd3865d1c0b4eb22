-- Every delivery of a flare, ejection or storm as an event.
SELECT response_id, record_pos, event_id, feed AS event_type,
    CASE WHEN event_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ' AND event_time >= '0001'
        THEN try_strptime(event_time, '%Y-%m-%dT%H:%MZ') END AS event_time,
    CASE feed
        WHEN 'FLR' THEN format('Class {} solar flare', class_type)
        WHEN 'CME' THEN concat_ws(' from ', 'Coronal mass ejection', nullif(source_location, ''))
        ELSE 'Geomagnetic storm' END AS description,
    CASE WHEN class_type[2:] SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        THEN try_cast(class_type[2:] AS DOUBLE) END AS severity_score
FROM delivered_events
