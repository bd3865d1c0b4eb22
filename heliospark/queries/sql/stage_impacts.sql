-- Typed impacts.
SELECT
    enlil_link,
    location,
    CASE WHEN arrivalTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ'
        AND arrivalTime >= '0001'
        THEN try_strptime(arrivalTime, '%Y-%m-%dT%H:%MZ') END AS arrival_time,
    isGlancingBlow AS is_glancing_blow,
    isMinorImpact AS is_minor_impact
FROM raw_cme_impacts
