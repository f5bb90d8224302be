-- Quantiles of cents have at most three places, so a cast to four removes the double's noise.
SELECT zip_code,
       count(*) AS n,
       (sign(sum(base_msrp)) * (((200 * abs(sum(base_msrp)))::BIGINT + n) // (2 * n)) * 0.01)
           ::DECIMAL(12, 2) AS avg_msrp,
       round(median(base_msrp::DOUBLE)::DECIMAL(18, 4), 2)::DECIMAL(12, 2) AS median_msrp,
       round(quantile_cont(base_msrp::DOUBLE, 0.9)::DECIMAL(18, 4), 2)::DECIMAL(12, 2) AS p90_msrp
FROM registrations
WHERE zip_code IS NOT NULL AND base_msrp IS NOT NULL
GROUP BY zip_code
