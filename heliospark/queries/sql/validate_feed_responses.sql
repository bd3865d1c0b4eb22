-- The verdict on every landed response.
WITH typed_fields AS (
    SELECT table_name, kind, unnest(names) AS field
    FROM (VALUES
        ('raw_flr', 'bigint', ['activeRegionNum']),
        ('raw_flr', 'int', ['versionId']),
        ('raw_cme', 'bigint', ['activeRegionNum']),
        ('raw_cme', 'int', ['versionId']),
        ('raw_cme', 'list', ['cmeAnalyses']),
        ('raw_cme_analyses', 'flag', ['isMostAccurate']),
        ('raw_cme_analyses', 'number', ['latitude', 'longitude', 'halfAngle', 'speed',
            'levelOfData', 'tilt', 'minorHalfWidth', 'speedMeasuredAtHeight']),
        ('raw_cme_analyses', 'list', ['enlilList']),
        ('raw_cme_enlil', 'number', ['au', 'estimatedDuration', 'rmin_re',
            'kp_18', 'kp_90', 'kp_135', 'kp_180']),
        ('raw_cme_enlil', 'flag', ['isEarthGB', 'isEarthMinorImpact']),
        ('raw_cme_enlil', 'list', ['impactList']),
        ('raw_cme_impacts', 'flag', ['isGlancingBlow', 'isMinorImpact']),
        ('raw_gst', 'int', ['versionId']),
        ('raw_gst', 'list', ['allKpIndex']),
        ('raw_gst_kp_index', 'number', ['kpIndex'])
    ) AS declared(table_name, kind, names)
), mistyped AS (
    SELECT response_id
    FROM (
        SELECT response_id, kind, json_extract(item, field) AS sent
        FROM response_objects JOIN typed_fields USING (table_name)
    )
    WHERE json_type(sent) <> 'NULL' AND NOT CASE kind
        WHEN 'int' THEN json_type(sent) LIKE '%INT' AND try_cast(sent AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN json_type(sent) LIKE '%INT' AND try_cast(sent AS BIGINT) IS NOT NULL
        WHEN 'number' THEN json_type(sent) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'flag' THEN json_type(sent) = 'BOOLEAN'
        ELSE json_type(sent) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(sent, '$[*]')) END
), judged AS (
    SELECT *, CASE WHEN feed NOT IN ('FLR', 'CME', 'GST') THEN 'unknown_feed'
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN records IS NULL THEN 'malformed'
        WHEN response_id IN (SELECT response_id FROM mistyped) THEN 'wrong_type'
        WHEN response_id IN (SELECT response_id FROM response_objects WHERE row_key IS NULL)
            THEN 'missing_key'
        ELSE 'accepted' END AS verdict
    FROM response_bodies
)
SELECT response_id, feed, verdict,
    CASE WHEN verdict = 'accepted' THEN len(records) END AS record_count
FROM judged
