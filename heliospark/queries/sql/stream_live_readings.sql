-- One row per source and observed time.
SELECT source, observed_time, first(kp_index ORDER BY poll_id DESC) AS kp_index,
    first(storm_scales ORDER BY poll_id DESC) AS storm_scales, count(*) AS polls,
    min(polled_at) AS first_polled_at, count(DISTINCT kp_index) > 1 AS revised
FROM valid_polls
WHERE source IS NOT NULL
GROUP BY source, observed_time
