-- Cleans the caller's relation raw_records. Columns that are not raw fields pass through.
WITH points AS (
    SELECT *, CASE WHEN json_valid(geocoded_column) THEN geocoded_column END -> '$.coordinates' AS pair
    FROM raw_records
), stripped AS (
    SELECT * EXCLUDE (pair), json_array_length(pair) = 2 AS is_pair,
           [regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') FOR text IN
               [model_year, electric_range, replace(base_msrp, ',', ''), pair ->> 0, pair ->> 1, ev_type]
           ] AS texts
    FROM points
), matched AS (
    SELECT *,
           [if(regexp_full_match(text, '[+-]?\d+'), text, NULL) FOR text IN texts] AS integers,
           [if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), text, NULL)
               FOR text IN texts] AS numbers,
           is_pair AND numbers[4] IS NOT NULL AND numbers[5] IS NOT NULL AS has_point
    FROM stripped
), typed AS (
    SELECT * REPLACE (
               try_cast(integers[1] AS INTEGER) AS model_year,
               try_cast(integers[2] AS INTEGER) AS electric_range,
               try_cast(numbers[3] AS DECIMAL(12, 2)) AS base_msrp,
               CASE WHEN texts[6] LIKE 'Battery Electric%' THEN 'Battery Electric Vehicle (BEV)'
                    WHEN texts[6] LIKE 'Plug-in Hybrid%' THEN 'Plug-in Hybrid Electric Vehicle (PHEV)'
                    WHEN ev_type <> '' THEN texts[6] END AS ev_type),
           if(has_point, try_cast(numbers[5] AS DECIMAL(9, 6)), NULL) AS latitude,
           if(has_point, try_cast(numbers[4] AS DECIMAL(9, 6)), NULL) AS longitude
    FROM matched
)
SELECT * EXCLUDE (geocoded_column, is_pair, texts, integers, numbers, has_point),
       concat_ws(',',
           if(numbers[3] IS NOT NULL AND base_msrp IS NULL, 'base_msrp', NULL),
           if(integers[2] IS NOT NULL AND electric_range IS NULL, 'electric_range', NULL),
           if(NOT regexp_matches(ev_type, '^(Battery Electric|Plug-in Hybrid)'), 'ev_type', NULL),
           if(has_point AND latitude IS NULL, 'latitude', NULL),
           if(has_point AND longitude IS NULL, 'longitude', NULL),
           if(integers[1] IS NOT NULL AND model_year IS NULL, 'model_year', NULL)) AS faults
FROM typed
