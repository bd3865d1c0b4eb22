-- Valid readings by the three-hour period since their storm's start.
SELECT (3 * ceil(date_sub('minute', start_time, observed_time) / 180))::BIGINT AS hours,
    count(*) AS readings, avg(kp_index) AS mean_kp, max(kp_index) AS max_kp,
    avg((kp_index >= 5)::INTEGER) AS storm_share,
    avg((kp_index >= 7)::INTEGER) AS strong_storm_share
FROM stage_kp_readings JOIN stage_storms USING (gst_id)
WHERE hours IS NOT NULL AND kp_index BETWEEN 0 AND 9 AND NOT isnan(kp_index)
GROUP BY hours
