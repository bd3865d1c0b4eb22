-- Each ejection with its region's last flare peak of the two hours before.
WITH matched AS (
    SELECT DISTINCT ON (cme_id) cme_id, cmes.active_region_num, start_time, flr_id, class_type,
        date_sub('minute', peak_time, start_time) AS delay_minutes
    FROM stage_cmes AS cmes LEFT JOIN stage_flares AS flares
        ON flares.active_region_num = cmes.active_region_num
        AND peak_time BETWEEN start_time - INTERVAL 120 MINUTES AND start_time
    ORDER BY cme_id, peak_time DESC, flr_id
)
SELECT *, CASE WHEN flr_id IS NOT NULL THEN EXISTS (
    FROM event_mentions WHERE from_type = 'CME' AND from_id = cme_id AND to_id = flr_id
) END AS is_linked
FROM matched
