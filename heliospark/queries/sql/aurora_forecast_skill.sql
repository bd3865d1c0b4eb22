-- Modelled ejections by predicted and observed aurora chance.
WITH observed AS (
    SELECT to_id AS cme_id, max(peak_kp) AS kp,
        CASE WHEN kp >= 7 THEN 'high' WHEN kp >= 5 THEN 'moderate' ELSE 'low' END AS chance
    FROM event_mentions JOIN storm_profiles ON from_type = 'GST' AND from_id = gst_id
    GROUP BY to_id
)
SELECT coalesce(aurora_chance, 'none') AS predicted_chance,
    coalesce(chance, 'none') AS observed_chance, count(*) AS cmes,
    avg(max_kp - kp) FILTER (max_kp BETWEEN 0 AND 9) AS mean_kp_error
FROM (SELECT DISTINCT cme_id FROM stage_model_runs JOIN stage_analyses USING (analysis_link))
LEFT JOIN earth_arrival_outlook USING (cme_id)
LEFT JOIN observed USING (cme_id)
GROUP BY ALL
