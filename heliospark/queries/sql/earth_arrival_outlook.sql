-- Ejections whose newest run predicts an arrival at Earth.
SELECT cme_id, enlil_link, estimated_shock_arrival_time AS arrival_time, is_earth_gb,
    list_max([kp FOR kp IN [kp_18, kp_90, kp_135, kp_180] IF NOT isnan(kp)]) AS max_kp,
    CASE WHEN max_kp >= 7 THEN 'high' WHEN max_kp >= 5 THEN 'moderate' ELSE 'low' END
        AS aurora_chance,
    min(arrival_time) OVER (PARTITION BY cme_id) AS earliest_arrival,
    max(arrival_time) OVER (PARTITION BY cme_id) AS latest_arrival
FROM stage_model_runs JOIN stage_analyses USING (analysis_link)
QUALIFY arrival_time IS NOT NULL AND row_number() OVER (
    PARTITION BY cme_id ORDER BY model_completion_time DESC NULLS LAST, enlil_link) = 1
