SELECT make, ev_type, count(*) AS vehicles,
       if(count(DISTINCT miles) > 1, regr_slope(price, miles), NULL) AS dollars_per_mile,
       if(count(DISTINCT miles) > 1, regr_intercept(price, miles), NULL) AS intercept,
       if(count(DISTINCT miles) > 1 AND count(DISTINCT price) > 1, corr(price, miles), NULL) AS correlation
FROM (SELECT make, ev_type, base_msrp AS price, electric_range AS miles FROM registrations)
WHERE make IS NOT NULL AND ev_type IS NOT NULL AND price > 0 AND miles > 0
GROUP BY make, ev_type
HAVING vehicles >= 10
