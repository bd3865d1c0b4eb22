-- Every delivery of a predicted impact.
SELECT
    response_id,
    place[1] AS record_pos,
    place[2] AS analysis_pos,
    place[3] AS run_pos,
    place[4] AS impact_pos,
    parent_key AS enlil_link,
    item ->> 'location' AS location,
    item ->> 'arrivalTime' AS arrivalTime,
    try_cast(item ->> 'isGlancingBlow' AS BOOLEAN) AS isGlancingBlow,
    try_cast(item ->> 'isMinorImpact' AS BOOLEAN) AS isMinorImpact
FROM deliveries
WHERE table_name = 'raw_cme_impacts'
