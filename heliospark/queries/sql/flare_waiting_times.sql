-- Waits between a region's flares, and bursts with waits of up to 360 minutes.
WITH waits AS (
    SELECT flr_id, active_region_num, begin_time, lag(flr_id) OVER in_order AS previous_flr_id,
        date_sub('minute', lag(begin_time) OVER in_order, begin_time) AS wait_minutes
    FROM stage_flares
    WHERE active_region_num IS NOT NULL AND begin_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY active_region_num ORDER BY begin_time, flr_id)
), bursts AS (
    SELECT *, 1 + count(*) FILTER (wait_minutes > 360)
        OVER (PARTITION BY active_region_num ORDER BY begin_time, flr_id) AS burst_no
    FROM waits
)
SELECT *, count(*) OVER (PARTITION BY active_region_num, burst_no) AS burst_flares FROM bursts
