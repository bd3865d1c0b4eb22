-- Events per type, year and ten-degree cell of the solar disc.
WITH places AS (
    SELECT event_type, year(event_time)::INTEGER AS year,
        try_cast(translate(regexp_extract(place, '^([NS]\d\d?)[EW]\d{1,3}$', 1), 'NS', '+-')
            AS INTEGER)
            AS lat,
        try_cast(translate(regexp_extract(place, '^[NS]\d\d?([EW]\d{1,3})$', 1), 'WE', '+-')
            AS INTEGER)
            AS lon,
        abs(lat) <= 90 AND abs(lon) <= 180 AS is_valid
    FROM (
        SELECT 'FLR' AS event_type, peak_time AS event_time, source_location AS place
        FROM stage_flares
        UNION ALL SELECT 'CME', start_time, source_location FROM stage_cmes
    )
)
SELECT event_type, year,
    CASE WHEN is_valid THEN floor(lat / 10)::INTEGER * 10 END AS lat_band,
    CASE WHEN is_valid THEN floor(lon / 10)::INTEGER * 10 END AS lon_band,
    count(*) AS events
FROM places
GROUP BY ALL
