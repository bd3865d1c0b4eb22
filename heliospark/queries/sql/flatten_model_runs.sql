-- Every delivery of a model run.
SELECT
    response_id,
    place[1] AS record_pos,
    place[2] AS analysis_pos,
    place[3] AS run_pos,
    row_key AS enlil_link,
    parent_key AS analysis_link,
    item ->> 'modelCompletionTime' AS modelCompletionTime,
    try_cast(item ->> 'au' AS DOUBLE) AS au,
    item ->> 'estimatedShockArrivalTime' AS estimatedShockArrivalTime,
    try_cast(item ->> 'estimatedDuration' AS DOUBLE) AS estimatedDuration,
    try_cast(item ->> 'rmin_re' AS DOUBLE) AS rmin_re,
    try_cast(item ->> 'kp_18' AS DOUBLE) AS kp_18,
    try_cast(item ->> 'kp_90' AS DOUBLE) AS kp_90,
    try_cast(item ->> 'kp_135' AS DOUBLE) AS kp_135,
    try_cast(item ->> 'kp_180' AS DOUBLE) AS kp_180,
    try_cast(item ->> 'isEarthGB' AS BOOLEAN) AS isEarthGB,
    try_cast(item ->> 'isEarthMinorImpact' AS BOOLEAN) AS isEarthMinorImpact
FROM deliveries
WHERE table_name = 'raw_cme_enlil'
