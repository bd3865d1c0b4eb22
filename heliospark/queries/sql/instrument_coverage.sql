-- Events per type and instrument.
WITH lists AS (
    SELECT text AS instruments, list(DISTINCT item ->> 'displayName') AS names
    FROM stored_objects
    WHERE json_type(item, '$.displayName') = 'VARCHAR'
    GROUP BY ALL
), seen AS (
    SELECT event_type, event_time, len(names) = 1 AS is_sole,
        unnest(coalesce(names, [NULL])) AS instrument
    FROM (
        SELECT 'FLR' AS event_type, begin_time AS event_time, instruments FROM stage_flares
        UNION ALL SELECT 'CME', start_time, instruments FROM stage_cmes
    )
    LEFT JOIN lists USING (instruments)
)
SELECT event_type, instrument, count(*) AS events, count(*) FILTER (is_sole) AS sole_events,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM seen
GROUP BY ALL
