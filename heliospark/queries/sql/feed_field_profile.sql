-- How often each top-level field is filled, null or absent.
WITH records AS (
    SELECT feed, response_id, place, item FROM deliveries WHERE len(place) = 1
), known AS (
    SELECT 'FLR' AS feed, column_name AS field_name FROM (DESCRIBE raw_flr)
    UNION SELECT 'CME', column_name FROM (DESCRIBE raw_cme)
    UNION SELECT 'GST', column_name FROM (DESCRIBE raw_gst)
    UNION VALUES ('CME', 'cmeAnalyses'), ('GST', 'allKpIndex')
), sent AS (
    SELECT feed, field_name, arg_max(kind, n) = 'NULL' AS is_null
    FROM (
        SELECT feed, response_id, place, unnest(json_keys(item)) AS field_name,
            unnest(json_type(item, '$.*')) AS kind, generate_subscripts(json_keys(item), 1) AS n
        FROM records
    )
    GROUP BY feed, response_id, place, field_name
)
SELECT feed, field_name, bool_or(is_known) AS is_known,
    count(*) FILTER (NOT is_null) AS filled_records,
    count(*) FILTER (is_null) AS null_records,
    total - count(is_null) AS absent_records
FROM (
    SELECT feed, field_name, is_null, false AS is_known FROM sent
    UNION ALL SELECT feed, field_name, NULL, true FROM known
)
JOIN (SELECT feed, count(*) AS total FROM records GROUP BY feed) USING (feed)
GROUP BY feed, field_name, total
