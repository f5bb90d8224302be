SELECT load_id, count(*) FILTER (faults = '') AS accepted, count(*) FILTER (faults <> '') AS quarantined,
       count(*) FILTER (faults = '' AND dol_vehicle_id IS NULL) AS keyless,
       count(latitude) FILTER (faults = '') AS located,
       (sum(base_msrp) FILTER (faults = ''))::DECIMAL(22, 2) AS msrp_total
FROM ${cleaned_feed}
GROUP BY ALL
