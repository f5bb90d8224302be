WITH shares AS (
    SELECT *, sum(n) OVER (PARTITION BY city) AS total,
           sum(n) OVER ranked AS held, row_number() OVER ranked AS place
    FROM (SELECT city, make, count(*) AS n FROM registrations WHERE state = 'WA' GROUP BY ALL)
    WHERE city IS NOT NULL AND make IS NOT NULL
    WINDOW ranked AS (PARTITION BY city ORDER BY n DESC, make)
)
SELECT city, sum(n)::BIGINT AS vehicles, count(*) AS makes, arg_min(make, place) AS top_make,
       max(n / total) AS top_share, sum((n / total) ** 2) AS concentration,
       min(place) FILTER (5 * held >= 4 * total) AS makes_for_80
FROM shares
GROUP BY city
