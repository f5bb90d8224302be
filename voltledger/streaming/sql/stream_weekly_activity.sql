SELECT (updated_at::DATE - days_in::INTEGER)::TIMESTAMP AS window_start,
       ifnull(county, 'Unknown') AS county, count(*) AS records,
       count(*) FILTER (dol_vehicle_id IS NULL) AS keyless, max(updated_at) AS last_update
FROM (SELECT DISTINCT *, unnest(range(7)) AS days_in FROM feed_records WHERE updated_at IS NOT NULL)
GROUP BY ALL
