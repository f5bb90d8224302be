SELECT ifnull(r.county, 'Unknown') AS county, count(*) AS ev_count
FROM registrations r
WHERE state = 'WA'
GROUP BY r.county
ORDER BY 2 DESC, 1
LIMIT 20
