SELECT binding_no, county, make, count(*) AS vehicles
FROM registrations
JOIN (VALUES (1, 'WA', 2020), (2, 'WA', 2024), (3, 'WA'' OR ''1''=''1', 0))
     AS bindings(binding_no, bound_state, least_year)
  ON state = bound_state AND model_year >= least_year
GROUP BY ALL
