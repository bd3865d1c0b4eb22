-- Stretches of an event's consecutive deliveries with equal state.
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed, event_id ORDER BY response_id, record_pos) AS n,
        n - row_number() OVER (
            PARTITION BY feed, event_id, version_id, submission_time, event_time, class_type,
                source_location
            ORDER BY response_id, record_pos) AS island
    FROM delivered_events
), stretches AS (
    SELECT feed, event_id, version_id, submission_time, event_time, class_type, source_location,
        island, min(n) AS first_n, count(*) AS deliveries, min(response_id) AS from_response_id
    FROM islands
    GROUP BY ALL
)
SELECT feed, event_id, (row_number() OVER history)::INTEGER AS revision_no, version_id,
    submission_time, event_time, class_type, source_location, deliveries, from_response_id,
    lead(from_response_id) OVER history AS until_response_id,
    coalesce(version_id < lag(version_id) OVER history, false) AS version_went_back
FROM stretches
WINDOW history AS (PARTITION BY feed, event_id ORDER BY first_n)
