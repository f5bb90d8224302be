WITH RECURSIVE named AS (SELECT id, unnest(names) AS utility FROM ${utility_names}),
links AS (SELECT DISTINCT a.utility, b.utility AS other FROM named a JOIN named b USING (id)),
reach AS (
    FROM links
    UNION
    SELECT reach.utility, links.other FROM reach JOIN links ON links.utility = reach.other
), networks AS (SELECT utility, min(other) AS network FROM reach GROUP BY ALL)
FROM networks
JOIN (SELECT network, count(DISTINCT utility) AS members, count(DISTINCT id) AS network_vehicles
      FROM named JOIN networks USING (utility)
      GROUP BY ALL) USING (network)
