WITH home AS (
    SELECT ifnull(legislative_district, 'Unknown') AS legislative_district,
           ifnull(cafv_type, 'Unknown') AS category
    FROM registrations
    WHERE state = 'WA'
), cells AS (
    SELECT legislative_district, count(*) AS of_district, histogram(category) AS own,
           unnest((SELECT map_entries(histogram(category)) FROM home)) AS statewide
    FROM home
    GROUP BY legislative_district
)
SELECT legislative_district, statewide.key AS cafv_type, ifnull(own[cafv_type], 0)::BIGINT AS vehicles,
       vehicles / of_district AS district_share,
       of_district * statewide.value / (SELECT count(*) FROM home) AS expected
FROM cells
