FROM ${price_statistics_by_zip}
WHERE n >= 10
ORDER BY avg_msrp DESC, zip_code
LIMIT 50
