-- The rows of each raw table.
SELECT 'raw_flr' AS table_name, count(*) AS row_count FROM raw_flr
UNION ALL SELECT 'raw_cme', count(*) FROM raw_cme
UNION ALL SELECT 'raw_cme_analyses', count(*) FROM raw_cme_analyses
UNION ALL SELECT 'raw_cme_enlil', count(*) FROM raw_cme_enlil
UNION ALL SELECT 'raw_cme_impacts', count(*) FROM raw_cme_impacts
UNION ALL SELECT 'raw_gst', count(*) FROM raw_gst
UNION ALL SELECT 'raw_gst_kp_index', count(*) FROM raw_gst_kp_index
