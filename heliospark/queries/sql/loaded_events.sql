-- The events of the warehouse after loading, each with its origin.
SELECT *, 'feed' AS origin FROM feed_events
UNION ALL
SELECT *, 'warehouse' FROM stored_events ANTI JOIN feed_events USING (event_id, event_type)
