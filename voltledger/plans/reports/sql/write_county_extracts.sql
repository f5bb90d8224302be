SELECT ifnull(nullif(county, ''), 'Unknown') AS county_label,
       count(*) AS vehicles, min(id) AS min_id, max(id) AS max_id,
       count(base_msrp) AS priced, sum(base_msrp)::DECIMAL(22, 2) AS msrp_total
FROM registrations
GROUP BY ALL
