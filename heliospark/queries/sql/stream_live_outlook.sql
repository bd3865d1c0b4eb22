-- The valid poll observed last.
SELECT * EXCLUDE (polled_at) FROM valid_polls ORDER BY observed_time DESC, poll_id DESC LIMIT 1
