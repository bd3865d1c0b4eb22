-- Polls per source and three-hour period.
SELECT source, time_bucket(INTERVAL 3 HOURS, observed_time) AS period_start, count(*) AS polls,
    avg(kp_index) AS mean_kp, max(kp_index) AS max_kp,
    CASE WHEN max_kp >= 7 THEN 'high' WHEN max_kp >= 5 THEN 'moderate' ELSE 'low' END
        AS aurora_chance
FROM valid_polls
WHERE source IS NOT NULL
GROUP BY source, period_start
