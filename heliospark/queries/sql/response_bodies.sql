-- Responses with their records; null unless the body is a standard JSON array of objects.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body)
        AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'),
            '(?i)nan|inf|,\s*[]}]')
        THEN body END AS document
    FROM feed_responses
)
SELECT response_id, feed, start_date, end_date, http_status,
    CASE WHEN json_type(document) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
        THEN json_extract(document, '$[*]') END AS records
FROM parsed
