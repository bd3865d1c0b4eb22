-- Every object of every readable response, with the table it belongs to and its place.
WITH RECURSIVE child_lists(parent_table, field, table_name) AS (VALUES
    ('raw_cme', 'cmeAnalyses', 'raw_cme_analyses'),
    ('raw_cme_analyses', 'enlilList', 'raw_cme_enlil'),
    ('raw_cme_enlil', 'impactList', 'raw_cme_impacts'),
    ('raw_gst', 'allKpIndex', 'raw_gst_kp_index')
), objects(response_id, load_day, table_name, place, row_key, parent_key, item) AS (
    SELECT response_id, end_date, 'raw_' || lower(feed), [(n - 1)::INTEGER],
        item ->> CASE feed WHEN 'FLR' THEN 'flrID' WHEN 'CME' THEN 'activityID' ELSE 'gstID' END,
        NULL::VARCHAR, item
    FROM (
        SELECT response_id, end_date, feed, unnest(records) AS item,
            generate_subscripts(records, 1) AS n
        FROM response_bodies
    )
    UNION ALL
    SELECT response_id, load_day, table_name, list_append(place, (n - 1)::INTEGER),
        CASE table_name
            WHEN 'raw_cme_impacts' THEN row_key
            WHEN 'raw_gst_kp_index' THEN row_key || '-kp-' || (n - 1)
            ELSE child ->> 'link' END,
        row_key, child
    FROM (
        SELECT * EXCLUDE (children), unnest(children) AS child, generate_subscripts(children, 1)
            AS n
        FROM (
            SELECT response_id, load_day, child_lists.table_name, place, row_key,
                json_extract(json_extract(item, field), '$[*]') AS children
            FROM objects JOIN child_lists ON parent_table = objects.table_name
        )
    )
)
SELECT * FROM objects
