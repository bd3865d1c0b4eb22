-- Links between existing events, in both directions.
WITH links AS (
    SELECT from_id, to_id FROM event_mentions WHERE to_id IN (SELECT event_id FROM stored_events)
)
SELECT from_id, to_id FROM links UNION SELECT to_id, from_id FROM links
