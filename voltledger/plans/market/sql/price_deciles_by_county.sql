SELECT county, decile, count(*) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY county) AS county_share,
       min(base_msrp) AS min_msrp, max(base_msrp) AS max_msrp
FROM (SELECT ifnull(county, 'Unknown') AS county, base_msrp,
             (1 + 10 * (rank() OVER (ORDER BY base_msrp) - 1) // count(*) OVER ())::INTEGER AS decile
      FROM registrations
      WHERE state = 'WA' AND base_msrp > 0)
GROUP BY county, decile
