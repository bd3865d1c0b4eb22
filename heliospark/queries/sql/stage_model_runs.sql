-- Typed model runs.
SELECT
    enlil_link,
    analysis_link,
    CASE WHEN modelCompletionTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ'
        AND modelCompletionTime >= '0001'
        THEN try_strptime(modelCompletionTime, '%Y-%m-%dT%H:%MZ') END AS model_completion_time,
    au,
    CASE WHEN estimatedShockArrivalTime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\dZ'
        AND estimatedShockArrivalTime >= '0001'
        THEN try_strptime(estimatedShockArrivalTime, '%Y-%m-%dT%H:%MZ') END
            AS estimated_shock_arrival_time,
    estimatedDuration AS estimated_duration,
    rmin_re, kp_18, kp_90, kp_135, kp_180,
    isEarthGB AS is_earth_gb,
    isEarthMinorImpact AS is_earth_minor_impact
FROM raw_cme_enlil
