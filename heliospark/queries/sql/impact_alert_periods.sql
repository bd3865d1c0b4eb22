-- Unbroken periods within six hours of a predicted impact.
WITH marked AS (
    SELECT *, arrival_time - lag(arrival_time) OVER (PARTITION BY location ORDER BY arrival_time)
        > INTERVAL 12 HOURS AS opens
    FROM stage_impacts
    WHERE location <> '' AND arrival_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY arrival_time)
        AS period_no
    FROM marked
)
SELECT location, min(arrival_time) - INTERVAL 6 HOURS AS period_start,
    max(arrival_time) + INTERVAL 6 HOURS AS period_end, count(*) AS impacts,
    count(DISTINCT enlil_link) AS runs, count(*) FILTER (NOT is_glancing_blow) AS direct_impacts
FROM numbered
GROUP BY location, period_no
