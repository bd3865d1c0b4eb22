-- Loaded child rows that their parent's last delivery doesn't list.
WITH parents AS (
    SELECT DISTINCT ON (table_name, row_key) row_key AS parent_key, response_id, item,
        CASE table_name
            WHEN 'raw_cme' THEN 'raw_cme_analyses'
            WHEN 'raw_cme_analyses' THEN 'raw_cme_enlil'
            WHEN 'raw_cme_enlil' THEN 'raw_cme_impacts'
            WHEN 'raw_gst' THEN 'raw_gst_kp_index' END AS child_table
    FROM deliveries
    ORDER BY table_name, row_key, response_id DESC, place DESC
)
SELECT table_name, row_key, parents.parent_key, parents.response_id AS parent_response_id,
    count(*) AS leftover_rows
FROM loaded_rows
JOIN parents ON child_table = table_name AND parents.parent_key = loaded_rows.parent_key
WHERE NOT CASE table_name
    WHEN 'raw_cme_analyses' THEN list_contains(item ->> '$.cmeAnalyses[*].link', row_key)
    WHEN 'raw_cme_enlil' THEN list_contains(item ->> '$.enlilList[*].link', row_key)
    WHEN 'raw_cme_impacts' THEN len(json_extract(item, '$.impactList[*]')) > 0
    ELSE list_contains(
        [parents.parent_key || '-kp-' || n
            FOR n IN range(len(json_extract(item, '$.allKpIndex[*]')))],
        row_key) END
GROUP BY ALL
