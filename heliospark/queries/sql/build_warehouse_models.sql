-- The size and time span of every view and mart.
SELECT * FROM (
    SELECT 'stg_flr', 'view', count(*), count(t), min(t), max(t)
    FROM (SELECT peak_time AS t FROM stage_flares)
    UNION ALL
    SELECT 'stg_cme', 'view', count(*), count(t), min(t), max(t)
    FROM (SELECT start_time AS t FROM stage_cmes)
    UNION ALL
    SELECT 'stg_cme_analyses', 'view', count(*), count(t), min(t), max(t)
    FROM (SELECT time_21_5 AS t FROM stage_analyses)
    UNION ALL
    SELECT 'stg_cme_enlil', 'view', count(*), count(t), min(t), max(t)
    FROM (SELECT model_completion_time AS t FROM stage_model_runs)
    UNION ALL
    SELECT 'stg_cme_impacts', 'view', count(*), count(t), min(t), max(t)
    FROM (SELECT arrival_time AS t FROM stage_impacts)
    UNION ALL
    SELECT 'stg_gst', 'view', count(*), count(t), min(t), max(t)
    FROM (SELECT start_time AS t FROM stage_storms)
    UNION ALL
    SELECT 'stg_gst_kp_index', 'view', count(*), count(t), min(t), max(t)
    FROM (SELECT observed_time AS t FROM stage_kp_readings)
    UNION ALL
    SELECT 'timeline', 'table', count(*), count(t), min(t), max(t)
    FROM (SELECT event_time AS t FROM stored_events)
    UNION ALL
    SELECT 'outlook', 'table', count(*), count(t), min(t), max(t)
    FROM (SELECT last_observed_time AS t FROM aurora_outlook)
) AS models(model, kind, row_count, timed_rows, first_time, last_time)
