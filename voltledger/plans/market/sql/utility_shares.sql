SELECT utility, county, count(*) AS vehicles, count(*) FILTER (sharing = 1) AS sole_vehicles,
       sum(1 / sharing) AS weighted_vehicles, sum(1 / sharing / of_county) AS county_share
FROM (SELECT county, count(*) OVER (PARTITION BY county) AS of_county, greatest(len(names), 1) AS sharing,
             unnest(if(len(names) > 0, names, ['Unknown'])) AS utility
      FROM ${utility_names})
GROUP BY ALL
