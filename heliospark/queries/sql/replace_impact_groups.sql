-- What each run's last delivered impacts do to its stored ones.
WITH sent AS (
    SELECT enlil_link, response_id,
        list_sort(list(json_array(location, arrivalTime, isGlancingBlow, isMinorImpact)::VARCHAR))
            AS bag
    FROM flatten_impacts
    GROUP BY ALL
), stored AS (
    SELECT enlil_link,
        list_sort(list(json_array(location, arrivalTime, isGlancingBlow, isMinorImpact)::VARCHAR))
            AS bag
    FROM raw_cme_impacts
    GROUP BY ALL
)
SELECT enlil_link, count(*) OVER (PARTITION BY enlil_link) AS deliveries, response_id,
    coalesce(len(stored.bag), 0) AS stored_impacts, len(sent.bag) AS new_impacts,
    sent.bag IS DISTINCT FROM stored.bag AS changed
FROM sent LEFT JOIN stored USING (enlil_link)
QUALIFY response_id = max(response_id) OVER (PARTITION BY enlil_link)
