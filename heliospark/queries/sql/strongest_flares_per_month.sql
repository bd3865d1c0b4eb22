-- Each month's ten strongest flares.
SELECT date_trunc('month', peak_time)::DATE AS month,
    (row_number() OVER (PARTITION BY month ORDER BY strength DESC, peak_time, flr_id))::INTEGER
        AS place,
    flr_id, class_type, peak_time, flux, active_region_num
FROM rated_flares
WHERE peak_time IS NOT NULL AND strength IS NOT NULL
QUALIFY place <= 10
