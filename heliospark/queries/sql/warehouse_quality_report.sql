-- Each raw table's rows and defects.
WITH checked(table_name, whole_row, is_orphan, times, texts) AS (
    SELECT 'raw_flr', to_json(r), false,
        [beginTime, peakTime, endTime, submissionTime], [instruments, linkedEvents,
            sentNotifications]
    FROM raw_flr AS r
    UNION ALL
    SELECT 'raw_cme', to_json(r), false,
        [startTime, submissionTime], [instruments, linkedEvents, sentNotifications]
    FROM raw_cme AS r
    UNION ALL
    SELECT 'raw_cme_analyses', to_json(r), activityID NOT IN (SELECT activityID FROM raw_cme),
        [time21_5, submissionTime], []
    FROM raw_cme_analyses AS r
    UNION ALL
    SELECT 'raw_cme_enlil', to_json(r), analysis_link
        NOT IN (SELECT analysis_link FROM raw_cme_analyses),
        [modelCompletionTime, estimatedShockArrivalTime], []
    FROM raw_cme_enlil AS r
    UNION ALL
    SELECT 'raw_cme_impacts', to_json(r), enlil_link NOT IN (SELECT enlil_link FROM raw_cme_enlil),
        [arrivalTime], []
    FROM raw_cme_impacts AS r
    UNION ALL
    SELECT 'raw_gst', to_json(r), false,
        [startTime, submissionTime], [linkedEvents, sentNotifications]
    FROM raw_gst AS r
    UNION ALL
    SELECT 'raw_gst_kp_index', to_json(r), gstID NOT IN (SELECT gstID FROM raw_gst),
        [observedTime], []
    FROM raw_gst_kp_index AS r
), names AS (
    SELECT unnest(['raw_flr', 'raw_cme', 'raw_cme_analyses', 'raw_cme_enlil', 'raw_cme_impacts',
        'raw_gst', 'raw_gst_kp_index']) AS table_name
), bad AS (
    SELECT list(text) AS bad_texts FROM stored_json
    WHERE coalesce(json_type(document), '') NOT IN ('ARRAY', 'NULL')
)
SELECT table_name, count(whole_row) AS row_count,
    row_count - count(DISTINCT whole_row) AS repeated_rows,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(*) FILTER (list_bool_or([
        t < '0001'
            OR t <> coalesce(strftime(try_strptime(t, '%Y-%m-%dT%H:%MZ'), '%Y-%m-%dT%H:%MZ'), '')
        FOR t IN times])) AS malformed_time_rows,
    count(*) FILTER (list_has_any(texts, (SELECT bad_texts FROM bad))) AS bad_json_rows
FROM names LEFT JOIN checked USING (table_name)
GROUP BY table_name
