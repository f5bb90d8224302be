SELECT ifnull(electric_utility, 'Unknown') AS electric_utility,
       ifnull(county, 'Unknown') AS county,
       count(*) AS n
FROM registrations
GROUP BY ALL
