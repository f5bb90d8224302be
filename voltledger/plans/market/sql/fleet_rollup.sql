SELECT ['city', 'county', 'state', 'total'][1 + bit_count(grouping(state, county, city))] AS area_level,
       state, county, city, count(*) AS vehicles,
       count(*) FILTER (ev_type = 'Battery Electric Vehicle (BEV)') AS bev,
       count(*) FILTER (ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)') AS phev,
       count(DISTINCT (make, model)) FILTER (make IS NOT NULL AND model IS NOT NULL) AS models,
       (sign(sum(base_msrp)) * 0.01
           * (((200 * abs(sum(base_msrp)))::BIGINT + count(base_msrp)) // (2 * count(base_msrp))))
           ::DECIMAL(12, 2) AS avg_msrp
FROM (SELECT * REPLACE (ifnull(state, 'Unknown') AS state, ifnull(county, 'Unknown') AS county,
                        ifnull(city, 'Unknown') AS city)
      FROM registrations)
GROUP BY ROLLUP (state, county, city)
