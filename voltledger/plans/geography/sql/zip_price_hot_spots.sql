WITH codes AS (
    SELECT zip_code, centre_latitude AS north, centre_longitude AS east, avg(base_msrp) AS mean_msrp
    FROM registrations JOIN ${zip_centres} USING (zip_code)
    WHERE base_msrp > 0
    GROUP BY ALL
    HAVING count(*) >= 10
), around AS (
    SELECT a.zip_code, a.mean_msrp, count(b.zip_code) AS neighbours, avg(b.mean_msrp) AS neighbour_msrp
    FROM codes a
    LEFT JOIN codes b
      ON a.zip_code <> b.zip_code
     AND 12742 * asin(sqrt(least(1,
             sin(radians(a.north - b.north) / 2) ** 2
             + cos(radians(a.north)) * cos(radians(b.north))
                 * sin(radians(a.east - b.east) / 2) ** 2))) <= 25
    GROUP BY ALL
)
SELECT *, (mean_msrp - avg(mean_msrp) OVER ()) * (neighbour_msrp - avg(mean_msrp) OVER ())
              / nullif(var_pop(mean_msrp) OVER (), 0) AS local_moran
FROM around
