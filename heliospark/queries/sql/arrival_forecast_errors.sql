-- Predicted arrivals against the first storm that names the ejection.
WITH first_storms AS (
    SELECT DISTINCT ON (to_id) to_id AS cme_id, gst_id, start_time AS storm_time
    FROM stage_storms JOIN event_mentions ON from_type = 'GST' AND from_id = gst_id
    WHERE start_time IS NOT NULL
    ORDER BY to_id, start_time, gst_id
)
SELECT enlil_link, cme_id, gst_id, estimated_shock_arrival_time AS predicted_time, storm_time,
    date_sub('minute', storm_time, predicted_time) AS error_minutes,
    date_sub('minute', model_completion_time, storm_time) AS lead_minutes
FROM stage_model_runs JOIN stage_analyses USING (analysis_link) JOIN first_storms USING (cme_id)
WHERE predicted_time IS NOT NULL
