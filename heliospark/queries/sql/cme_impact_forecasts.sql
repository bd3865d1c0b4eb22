-- Each predicted impact with its run, analysis and ejection.
SELECT enlil_link, location, arrival_time, is_glancing_blow, analysis_link, model_completion_time,
    cme_id, is_most_accurate, speed, start_time, source_location,
    date_sub('minute', start_time, arrival_time) AS transit_minutes,
    date_sub('minute', model_completion_time, arrival_time) AS warning_minutes
FROM stage_impacts
LEFT JOIN stage_model_runs USING (enlil_link)
LEFT JOIN stage_analyses USING (analysis_link)
LEFT JOIN stage_cmes USING (cme_id)
