WITH fields AS (
    SELECT raw.load_id,
           unnest(['model_year', 'electric_range', 'base_msrp', 'geocoded_column']) AS field_name,
           unnest([raw.model_year, raw.electric_range, raw.base_msrp, raw.geocoded_column]) AS text,
           unnest([clean.model_year, clean.electric_range, clean.base_msrp, clean.latitude]) AS number,
           regexp_replace(faults, 'latitude|longitude', 'geocoded_column') AS faults
    FROM (SELECT DISTINCT * FROM feed_records) raw JOIN ${cleaned_feed} clean USING (seq)
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY load_id, field_name, text) AS n,
           CASE WHEN regexp_full_match(ifnull(text, ''), '[\t-\r\x85\pZ]*') THEN 'missing'
                WHEN contains(faults, field_name) THEN 'too_large'
                WHEN number IS NULL THEN 'unparsable'
                ELSE 'parsed' END AS outcome
    FROM fields
)
SELECT load_id, field_name,
       count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'unparsable') AS unparsable,
       count(*) FILTER (outcome = 'too_large') AS too_large,
       count(*) FILTER (outcome = 'parsed') AS parsed,
       first(text ORDER BY n DESC, text) FILTER (outcome = 'unparsable') AS top_unparsable
FROM judged
GROUP BY ALL
