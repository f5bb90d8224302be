SELECT zip_code, count(*) AS vehicles, avg(base_msrp) AS mean_msrp, avg(model_year) AS mean_year,
       avg((ev_type = 'Battery Electric Vehicle (BEV)')::INTEGER) AS bev_share
FROM registrations
WHERE base_msrp > 0 AND COLUMNS(['zip_code', 'model_year', 'ev_type']) IS NOT NULL
GROUP BY zip_code
HAVING vehicles >= 10
