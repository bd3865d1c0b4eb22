-- The rows of all seven raw tables after every response has been applied.
SELECT * FROM row_versions
QUALIFY rank() OVER (
    PARTITION BY table_name, row_key
    ORDER BY response_id DESC NULLS LAST,
        CASE WHEN table_name <> 'raw_cme_impacts' THEN place END DESC) = 1
