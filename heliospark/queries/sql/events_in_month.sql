-- The flares and storms of February 2024.
SELECT event_id, event_type, parsed_time AS event_time, description, severity_score
FROM current_archive
WHERE event_month = '2024-02' AND event_type IN ('FLR', 'GST')
