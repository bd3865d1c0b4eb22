-- The flare table after loading.
SELECT DISTINCT ON (flrID) * EXCLUDE (record_pos)
FROM (FROM raw_flr UNION ALL BY NAME FROM flatten_flares)
ORDER BY flrID, response_id DESC NULLS LAST, record_pos DESC
