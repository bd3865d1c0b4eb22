-- Each distinct text of a stored JSON column, with its document if it is standard JSON.
SELECT text, CASE WHEN json_valid(text)
    AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'),
        '(?i)nan|inf|,\s*[]}]')
    THEN text END AS document
FROM (
    SELECT unnest([instruments, linkedEvents, sentNotifications]) AS text FROM raw_flr
    UNION SELECT unnest([instruments, linkedEvents, sentNotifications]) FROM raw_cme
    UNION SELECT unnest([linkedEvents, sentNotifications]) FROM raw_gst
)
