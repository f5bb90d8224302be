WITH years AS (
    SELECT ev_type, model_year, count(*) AS vehicles, count(miles) AS assessed,
           quantile_cont(miles, 0.1) AS p10_range, median(miles) AS median_range,
           quantile_cont(miles, 0.9) AS p90_range
    FROM (SELECT *, if(electric_range > 0, electric_range, NULL)::DOUBLE AS miles FROM registrations)
    WHERE ev_type IS NOT NULL AND model_year IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, a.median_range - b.median_range AS median_gain
FROM years a LEFT JOIN years b ON a.ev_type = b.ev_type AND a.model_year = b.model_year::BIGINT + 1
