-- Each storm summarised from its valid readings.
SELECT gst_id, start_time, count(kp_id) AS readings, avg(kp_index) AS mean_kp,
    max(kp_index) AS peak_kp, first(observed_time ORDER BY kp_index DESC, observed_time)
        AS peak_time,
    min(observed_time) AS first_time, max(observed_time) AS last_time,
    CASE WHEN peak_kp >= 7 THEN 'high' WHEN peak_kp >= 5 THEN 'moderate' ELSE 'low' END
        AS aurora_chance
FROM stage_storms LEFT JOIN (
    FROM stage_kp_readings WHERE observed_time IS NOT NULL AND kp_index BETWEEN 0 AND 9
) USING (gst_id)
GROUP BY gst_id, start_time
