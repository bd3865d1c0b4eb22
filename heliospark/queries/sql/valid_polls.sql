-- Each poll with a time and a Kp on the scale, once.
SELECT DISTINCT *,
    CASE WHEN kp_index >= 7 THEN 'high' WHEN kp_index >= 5 THEN 'moderate' ELSE 'low' END
        AS aurora_chance
FROM live_kp
WHERE observed_time IS NOT NULL AND kp_index BETWEEN 0 AND 9 AND NOT isnan(kp_index)
