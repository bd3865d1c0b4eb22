-- The outlook of every daily run through 2024-03-12.
WITH runs AS (
    SELECT unnest(generate_series(min(observed_time)::DATE + INTERVAL 6 HOURS,
        TIMESTAMP '2024-03-12 06:00', INTERVAL 1 DAY)) AS run_time
    FROM rated_readings
), best AS (
    SELECT DISTINCT ON (observed_time) * FROM rated_readings ORDER BY observed_time, kp_id
)
SELECT run_time::DATE AS run_day, gst_id, observed_time AS last_observed_time, kp AS last_kp_index,
    aurora_chance, date_sub('minute', observed_time, run_time) AS age_minutes
FROM runs ASOF JOIN best ON run_time >= observed_time
