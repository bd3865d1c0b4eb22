-- Each raw table's size after every daily load.
WITH days AS (
    SELECT end_date AS day FROM feed_responses UNION SELECT DATE '-infinity'
), names AS (
    SELECT unnest(['raw_flr', 'raw_cme', 'raw_cme_analyses', 'raw_cme_enlil', 'raw_cme_impacts',
        'raw_gst', 'raw_gst_kp_index']) AS table_name, day
    FROM days
), held AS (
    SELECT day, table_name, row_key
    FROM days JOIN row_versions ON coalesce(load_day, DATE '-infinity') <= day
    QUALIFY rank() OVER (
        PARTITION BY day, table_name, row_key
        ORDER BY load_day DESC NULLS LAST, response_id DESC,
            CASE WHEN table_name <> 'raw_cme_impacts' THEN place END DESC) = 1
)
SELECT day AS load_day, table_name, count(row_key) AS row_count,
    row_count - lag(row_count) OVER (PARTITION BY table_name ORDER BY day) AS row_change
FROM names LEFT JOIN held USING (day, table_name)
GROUP BY day, table_name
QUALIFY row_change IS NOT NULL
