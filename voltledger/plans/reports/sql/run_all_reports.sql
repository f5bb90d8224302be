SELECT 'top_counties' AS report, row_number() OVER (ORDER BY ev_count DESC, county) AS line_no,
       county AS label_1, NULL::VARCHAR AS label_2, NULL::VARCHAR AS label_3, ev_count AS n,
       NULL::DECIMAL(12, 2) AS avg_value, NULL::DECIMAL(12, 2) AS median_value,
       NULL::DECIMAL(12, 2) AS p90_value
FROM ${top_counties}
UNION ALL
SELECT 'top_models_per_city', row_number() OVER (ORDER BY city, n DESC, make, model),
       city, make, model, n, NULL, NULL, NULL
FROM ${top_models_per_city}
UNION ALL
SELECT 'range_by_type', row_number() OVER (ORDER BY ev_type),
       ev_type, NULL, NULL, vehicles, avg_electric_range, median_range::DECIMAL(12, 2), NULL
FROM ${range_by_type}
UNION ALL
SELECT 'msrp_by_zip', row_number() OVER (ORDER BY avg_msrp DESC, zip_code),
       zip_code, NULL, NULL, n, avg_msrp, median_msrp, p90_msrp
FROM ${msrp_by_zip}
UNION ALL
SELECT 'top_utilities', row_number() OVER (ORDER BY ev_count DESC, electric_utility),
       electric_utility, NULL, NULL, ev_count, NULL, NULL, NULL
FROM ${top_utilities}
UNION ALL
SELECT 'top_counties_per_utility', row_number() OVER (ORDER BY electric_utility, n DESC, county),
       electric_utility, county, NULL, n, NULL, NULL, NULL
FROM ${top_counties_per_utility}
