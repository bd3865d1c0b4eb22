-- Each ejection with its best analysis.
SELECT cme_id, start_time, count(analysis_link) OVER (PARTITION BY cme_id) AS analyses,
    analysis_link, is_most_accurate, speed, half_angle, latitude, longitude
FROM stage_cmes LEFT JOIN stage_analyses USING (cme_id)
QUALIFY row_number() OVER (
    PARTITION BY cme_id
    ORDER BY is_most_accurate IS TRUE DESC, stage_analyses.submission_time DESC NULLS LAST,
        analysis_link) = 1
