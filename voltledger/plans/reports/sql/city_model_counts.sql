SELECT city, make, model, count(*) AS n
FROM registrations
WHERE state = 'WA' AND COLUMNS(['city', 'make', 'model']) IS NOT NULL
GROUP BY ALL
