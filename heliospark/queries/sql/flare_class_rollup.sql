-- Flare counts and durations by period and class.
WITH by_period AS (
    SELECT unnest([strftime(peak_time, '%Y-%m'), strftime(peak_time, '%Y'), 'all']) AS period,
        CASE WHEN flare_class IN ('A', 'B', 'C', 'M', 'X') THEN flare_class ELSE 'other' END
            AS letter,
        active_region_num,
        CASE WHEN end_time >= begin_time THEN date_sub('minute', begin_time, end_time) END
            AS duration
    FROM stage_flares
    WHERE peak_time IS NOT NULL
)
SELECT period, flare_class, count(*) AS flares, count(DISTINCT active_region_num) AS regions,
    avg(duration) AS mean_minutes, max(duration) AS max_minutes
FROM (SELECT *, unnest([letter, 'all']) AS flare_class FROM by_period)
GROUP BY ALL
