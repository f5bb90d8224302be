WITH years AS (
    SELECT ifnull(county, 'Unknown') AS county, model_year, count(*) AS vehicles
    FROM registrations
    WHERE state = 'WA' AND model_year IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, (sum(a.vehicles) OVER (PARTITION BY a.county ORDER BY a.model_year))::BIGINT AS cumulative,
       cumulative / sum(a.vehicles) OVER (PARTITION BY a.county) AS cumulative_share,
       ifnull(b.vehicles, 0) AS previous_vehicles, (a.vehicles - b.vehicles) / b.vehicles AS growth
FROM years a LEFT JOIN years b ON a.county = b.county AND a.model_year = b.model_year::BIGINT + 1
