SELECT id, ifnull(county, 'Unknown') AS county,
       list_distinct([nullif(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g'), '')
                      FOR piece IN split(electric_utility, '|')]) AS names
FROM registrations
