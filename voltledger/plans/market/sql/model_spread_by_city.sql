SELECT make, model, city, n, dense_rank() OVER (ORDER BY of_model DESC, make, model) AS model_rank,
       n / of_model AS share_of_model, n / sum(n) OVER (PARTITION BY city) AS share_of_city,
       share_of_city / (of_model / sum(n) OVER ()) AS lift
FROM (SELECT *, sum(n) OVER (PARTITION BY make, model) AS of_model FROM ${city_model_counts})
