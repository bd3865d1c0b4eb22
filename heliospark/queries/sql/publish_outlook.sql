-- The outlook as a JSON document, or `null`.
WITH written AS (
    SELECT gst_id, strftime(last_observed_time, '%Y-%m-%dT%H:%M:%S') AS last_observed_time,
        CASE WHEN isfinite(last_kp_index) THEN last_kp_index END AS last_kp_index,
        source, aurora_chance, '2024-03-12T18:00:00.000000+00:00' AS calculated_at
    FROM aurora_outlook
)
SELECT *, to_json(written)::VARCHAR AS document FROM written
UNION ALL BY NAME
SELECT 'null' AS document WHERE NOT EXISTS (FROM written)
