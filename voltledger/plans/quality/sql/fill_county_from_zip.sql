WITH proposals AS (
    SELECT zip_code, sum(n)::BIGINT AS peers, first(county ORDER BY n DESC, county) AS proposed_county,
           max(n) / sum(n) AS support
    FROM (SELECT zip_code, county, count(*) AS n FROM registrations GROUP BY ALL)
    WHERE zip_code <> '' AND county NOT IN ('', 'Unknown')
    GROUP BY ALL
)
SELECT id, zip_code, ifnull(peers, 0) AS peers, proposed_county, support
FROM registrations LEFT JOIN proposals USING (zip_code)
WHERE ifnull(county, '') IN ('', 'Unknown')
