-- Each region's flares and ejections.
SELECT active_region_num, count(flr_id) AS flares, count(cme_id) AS cmes,
    min(coalesce(begin_time, start_time)) AS first_time,
    max(coalesce(begin_time, start_time)) AS last_time,
    count(strength) FILTER (flare_class IN ('M', 'X')) AS major_flares,
    coalesce(sum(flux), 0) AS total_flux,
    first(flr_id ORDER BY strength DESC, flr_id) FILTER (strength IS NOT NULL) AS strongest_flr_id
FROM (FROM rated_flares UNION ALL BY NAME FROM stage_cmes)
WHERE active_region_num IS NOT NULL
GROUP BY active_region_num
