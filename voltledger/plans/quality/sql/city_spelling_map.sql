-- levenshtein() counts bytes, so one edit is spelled out on code points.
WITH spellings AS (
    SELECT county, city, count(*) AS vehicles,
           trim(regexp_replace(lower(nfc_normalize(city)), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS form
    FROM registrations
    WHERE county IS NOT NULL AND form <> ''
    GROUP BY county, city
), forms AS (
    SELECT county, form, sum(vehicles) AS weight, first(city ORDER BY vehicles DESC, city) AS usual
    FROM spellings
    GROUP BY ALL
), targets AS (
    SELECT a.county, a.form, first(b.usual ORDER BY b.weight DESC, b.form) AS canonical_city
    FROM forms a JOIN forms b USING (county)
    WHERE a.form = b.form
       OR b.weight >= 10 * a.weight AND list_bool_or([
              left(a.form, i) = left(b.form, i)
              AND (a.form[i + 2:] IN (b.form[i + 1:], b.form[i + 2:]) OR a.form[i + 1:] = b.form[i + 2:])
              FOR i IN range(length(a.form) + 1)])
    GROUP BY ALL
)
SELECT county, city, vehicles, canonical_city FROM spellings JOIN targets USING (county, form)
