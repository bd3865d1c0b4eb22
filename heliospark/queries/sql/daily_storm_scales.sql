-- Each observed day's highest Kp and storm levels.
SELECT observed_time::DATE AS day,
    max(kp_index) FILTER (kp_index BETWEEN 0 AND 9) AS max_kp,
    CASE WHEN max_kp >= 7 THEN 'high' WHEN max_kp >= 5 THEN 'moderate' ELSE 'low' END
        AS aurora_chance,
    max(level) FILTER (word = 'R' || level) AS radio_blackout,
    max(level) FILTER (word = 'S' || level) AS radiation_storm,
    max(level) FILTER (word = 'G' || level) AS geomagnetic_storm
FROM (
    SELECT *, CASE WHEN word[2] BETWEEN '0' AND '5' THEN word[2]::INTEGER END AS level
    FROM (SELECT *, unnest(string_split(coalesce(storm_scales, ''), ' ')) AS word FROM live_kp)
)
WHERE observed_time IS NOT NULL
GROUP BY day
