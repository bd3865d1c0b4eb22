-- The entries with an id in every intact archive document.
WITH parsed AS (
    SELECT file_id, CASE WHEN json_valid(content)
        AND NOT regexp_matches(regexp_replace(content, '"(\\.|[^"\\])*"', '0', 'g'),
            '(?i)nan|inf|,\s*[]}]')
        THEN content END AS document
    FROM archive_files
), entries AS (
    SELECT file_id, unnest(json_extract(document, '$[*]')) AS item,
        generate_subscripts(json_extract(document, '$[*]'), 1) AS n
    FROM parsed
    WHERE list_has_all(['OBJECT'], json_type(document, '$[*]'))
)
SELECT file_id, (n - 1)::INTEGER AS entry_pos, item ->> 'event_id' AS event_id,
    item ->> 'event_type' AS event_type, item ->> 'event_time' AS event_time,
    item ->> 'description' AS description,
    CASE WHEN json_type(item, '$.severity_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(item ->> 'severity_score' AS DOUBLE) END AS severity_score
FROM entries
WHERE event_id <> ''
