FROM ${city_model_counts}
QUALIFY row_number() OVER (PARTITION BY city ORDER BY n DESC, make, model) <= 5
ORDER BY city, n DESC, make, model
