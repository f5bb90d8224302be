WITH described AS (
    SELECT id, vin_1_10, make, model, model_year
    FROM registrations
    WHERE COLUMNS(['vin_1_10', 'make', 'model', 'model_year']) IS NOT NULL
), majorities AS (
    SELECT vin_1_10, make AS expected_make, model AS expected_model, model_year AS expected_year,
           count(*) AS agreeing, (sum(count(*)) OVER (PARTITION BY vin_1_10))::BIGINT AS prefix_rows
    FROM described
    GROUP BY vin_1_10, make, model, model_year
    QUALIFY 2 * agreeing > prefix_rows
)
FROM described JOIN majorities USING (vin_1_10)
WHERE (make, model, model_year) <> (expected_make, expected_model, expected_year)
