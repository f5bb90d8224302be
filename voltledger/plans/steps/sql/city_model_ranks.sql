SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, make, model) AS rank_no
FROM ${city_model_counts}
