SELECT ifnull(r.electric_utility, 'Unknown') AS electric_utility, count(*) AS ev_count
FROM registrations r
GROUP BY r.electric_utility
ORDER BY 2 DESC, 1
LIMIT 20
