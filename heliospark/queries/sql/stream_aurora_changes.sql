-- Each source's first poll and every change of its aurora level.
WITH counted AS (
    SELECT * FROM valid_polls
    WHERE source IS NOT NULL
    QUALIFY observed_time = max(observed_time) OVER (PARTITION BY source ORDER BY poll_id)
)
SELECT source, poll_id, observed_time, kp_index,
    lag(aurora_chance) OVER (PARTITION BY source ORDER BY poll_id) AS previous_chance, aurora_chance
FROM counted
QUALIFY aurora_chance IS DISTINCT FROM previous_chance
