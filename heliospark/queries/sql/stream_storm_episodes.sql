-- Stretches of storm-level polls at most 30 minutes apart.
WITH marked AS (
    SELECT *, observed_time - lag(observed_time) OVER (PARTITION BY source ORDER BY observed_time)
        > INTERVAL 30 MINUTES AS opens
    FROM valid_polls
    WHERE source IS NOT NULL AND kp_index >= 5
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source ORDER BY observed_time) AS episode
    FROM marked
)
SELECT source, min(observed_time) AS first_time, max(observed_time) AS last_time, count(*) AS polls,
    max(kp_index) AS peak_kp, arg_max(aurora_chance, kp_index) AS aurora_chance
FROM numbered
GROUP BY source, episode
