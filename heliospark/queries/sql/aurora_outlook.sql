-- The outlook from the latest storm reading.
SELECT gst_id, observed_time AS last_observed_time, kp AS last_kp_index, source, aurora_chance,
    TIMESTAMPTZ '2024-03-12 18:00:00+00' AS calculated_at
FROM rated_readings
ORDER BY observed_time DESC NULLS LAST, kp_id
LIMIT 1
