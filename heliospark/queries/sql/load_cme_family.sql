-- The rows of the four ejection tables after loading.
SELECT table_name, CASE WHEN table_name <> 'raw_cme_impacts' THEN row_key END AS row_key,
    parent_key, time_text, label, response_id
FROM loaded_rows
WHERE table_name LIKE 'raw_cme%'
