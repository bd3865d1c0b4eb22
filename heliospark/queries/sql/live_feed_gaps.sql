-- Gaps of more than five minutes between a source's readings.
SELECT source, lag(observed_time) OVER (PARTITION BY source ORDER BY observed_time) AS gap_start,
    observed_time AS gap_end, date_sub('minute', gap_start, gap_end) AS gap_minutes
FROM stream_live_readings
QUALIFY gap_end > gap_start + INTERVAL 5 MINUTES
