-- Regions with at least two percent of a month's flares.
SELECT date_trunc('month', peak_time)::DATE AS month, active_region_num, count(*) AS flares,
    (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_flares
FROM stage_flares
WHERE active_region_num IS NOT NULL AND peak_time IS NOT NULL
GROUP BY month, active_region_num
QUALIFY flares * 50 >= month_flares
