-- Storm readings with NaN as null, and the aurora chance of each.
SELECT kp_id, gst_id, observed_time, nullif(kp_index, 'NaN') AS kp, source,
    CASE WHEN kp >= 7 THEN 'high' WHEN kp >= 5 THEN 'moderate' ELSE 'low' END AS aurora_chance
FROM stage_kp_readings
