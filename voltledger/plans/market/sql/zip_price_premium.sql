WITH RECURSIVE passes AS (
    SELECT 0 AS pass, zip_code, make, model, ln(base_msrp) AS y, 0::DOUBLE AS effect
    FROM registrations
    WHERE base_msrp > 0 AND COLUMNS(['zip_code', 'make', 'model']) IS NOT NULL
    UNION ALL
    SELECT pass + 1, zip_code, make, model, y, avg(y - product_effect) OVER (PARTITION BY zip_code)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY make, model) AS product_effect FROM passes)
    WHERE pass < 10
)
SELECT zip_code, count(*) AS vehicles, exp(avg(y) - (SELECT avg(y) FROM passes)) AS raw_index,
       exp(max(effect)) AS premium
FROM passes
WHERE pass = 10
GROUP BY zip_code
