SELECT report, fate, count(*) AS vehicles
FROM (
    SELECT if(state = 'WA', 'counted', 'other_state') AS top_counties,
           CASE WHEN state IS DISTINCT FROM 'WA' THEN 'other_state'
                WHEN city || make || model IS NULL THEN 'missing_label'
                ELSE 'counted' END AS top_models_per_city,
           CASE WHEN ifnull(ev_type, '') NOT IN ('Battery Electric Vehicle (BEV)',
                                                 'Plug-in Hybrid Electric Vehicle (PHEV)') THEN 'unknown_type'
                WHEN electric_range IS NULL THEN 'missing_value'
                ELSE 'counted' END AS range_by_type,
           CASE WHEN zip_code IS NULL THEN 'missing_label'
                WHEN base_msrp IS NULL THEN 'missing_value'
                WHEN count(base_msrp) OVER (PARTITION BY zip_code) < 10 THEN 'small_group'
                ELSE 'counted' END AS msrp_by_zip,
           'counted' AS top_utilities, 'counted' AS top_counties_per_utility
    FROM registrations
)
UNPIVOT (fate FOR report IN (COLUMNS(*)))
GROUP BY ALL
