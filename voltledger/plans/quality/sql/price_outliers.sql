SELECT *, CASE WHEN base_msrp < q1 - 3 * (q3 - q1) THEN 'low'
               WHEN base_msrp > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM (
    SELECT id, make, model, model_year, base_msrp, count(*) OVER alike AS peers,
           (quantile_cont(base_msrp::DOUBLE, 0.25) OVER alike)::DECIMAL(14, 4) AS q1,
           (quantile_cont(base_msrp::DOUBLE, 0.75) OVER alike)::DECIMAL(14, 4) AS q3
    FROM registrations
    WHERE base_msrp > 0 AND COLUMNS(['make', 'model', 'model_year']) IS NOT NULL
    WINDOW alike AS (PARTITION BY make, model, model_year)
)
WHERE peers >= 10 AND side IS NOT NULL
