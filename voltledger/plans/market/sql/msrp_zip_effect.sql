WITH scopes AS (SELECT unnest(['all', 'positive']) AS scope),
prices AS (
    SELECT scope, zip_code, base_msrp::DOUBLE AS price, avg(base_msrp) OVER code AS zip_mean
    FROM scopes JOIN registrations ON scope = 'all' OR base_msrp > 0
    WHERE zip_code IS NOT NULL AND base_msrp IS NOT NULL
    WINDOW code AS (PARTITION BY scope, zip_code)
    QUALIFY count(*) OVER code >= 10
), sums AS (
    SELECT scope, count(price) AS vehicles, count(DISTINCT zip_code) AS zips, avg(price) AS mean_msrp,
           var_pop(zip_mean) * vehicles AS b, sum((price - zip_mean) ** 2) AS w
    FROM scopes LEFT JOIN prices USING (scope)
    GROUP BY scope
)
SELECT * EXCLUDE (b, w), b / nullif(b + w, 0) AS eta_squared,
       b / nullif(zips - 1, 0) / nullif(w / nullif(vehicles - zips, 0), 0) AS f_statistic
FROM sums
