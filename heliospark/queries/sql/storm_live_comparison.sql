-- Stored readings beside the live readings of the three hours before.
SELECT kp_id, stored.observed_time, kp AS kp_index, count(*) AS live_readings,
    avg(live.kp_index) AS live_mean_kp, max(live.kp_index) AS live_max_kp,
    aurora_chance = CASE WHEN live_max_kp >= 7 THEN 'high'
        WHEN live_max_kp >= 5 THEN 'moderate' ELSE 'low' END AS same_chance
FROM rated_readings AS stored JOIN stream_live_readings AS live
    ON live.observed_time > stored.observed_time - INTERVAL 3 HOURS
    AND live.observed_time <= stored.observed_time
GROUP BY kp_id, stored.observed_time, kp, aurora_chance
