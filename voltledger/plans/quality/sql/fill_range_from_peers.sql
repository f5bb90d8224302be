WITH medians AS (
    SELECT ev_type, make, model, model_year, grouping(make, model, model_year) AS width,
           count(*) AS donors, median(electric_range::DOUBLE) AS filled_range
    FROM registrations
    WHERE electric_range > 0
    GROUP BY ev_type, ROLLUP ((make, model), model_year)
)
SELECT id, CASE width WHEN 0 THEN 'model_year' WHEN 1 THEN 'model' WHEN 7 THEN 'type' ELSE 'none' END AS basis,
       ifnull(donors, 0) AS donors, filled_range
FROM registrations r
LEFT JOIN medians m
  ON r.ev_type = m.ev_type
 AND (width = 7 OR r.make = m.make AND r.model = m.model AND (width = 1 OR r.model_year = m.model_year))
WHERE ifnull(electric_range, 0) <= 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY width) = 1
