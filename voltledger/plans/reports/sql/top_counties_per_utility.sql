FROM ${utility_county_counts}
QUALIFY row_number() OVER (PARTITION BY electric_utility ORDER BY n DESC, county) <= 5
ORDER BY electric_utility, n DESC, county
