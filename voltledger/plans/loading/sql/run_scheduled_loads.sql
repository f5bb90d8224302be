-- An era is the stretch of runs between two resets. Only era 0 starts from the stored rows.
WITH records AS MATERIALIZED ${cleaned_feed},
runs AS (
    SELECT load_id, sum(do_reset::INTEGER) OVER (ORDER BY load_id) AS era,
           CASE WHEN skip_load THEN 'skipped'
                WHEN load_id IN (SELECT load_id FROM records WHERE faults <> '') THEN 'failed'
                ELSE 'loaded' END AS status,
           if(skip_load, 0, (SELECT count(*) FROM records r WHERE r.load_id = l.load_id)) AS offered,
           skip_reports
    FROM load_runs l
), latest AS (
    SELECT runs.load_id, r.dol_vehicle_id, min(r.load_id) AS first_load,
           arg_max({state: r.state, county: r.county}, (r.load_id, r.seq)) AS place
    FROM runs
    JOIN runs earlier
      ON earlier.era = runs.era AND earlier.load_id <= runs.load_id AND earlier.status = 'loaded'
    JOIN records r ON r.load_id = earlier.load_id
    GROUP BY runs.load_id, r.dol_vehicle_id, if(r.dol_vehicle_id IS NULL, r.seq, 0)
), states AS (
    SELECT load_id, id IS NULL AND first_load = load_id AS is_new,
           unnest(ifnull(place, {state: state, county: county}))
    FROM (SELECT load_id, registrations.* FROM runs JOIN registrations ON era = 0)
    FULL JOIN latest USING (load_id, dol_vehicle_id)
), sizes AS (
    SELECT load_id, count(*) AS table_rows, count(*) FILTER (is_new) AS added FROM states GROUP BY ALL
), leaders AS (
    SELECT load_id, ifnull(county, 'Unknown') AS top_county, count(*) AS top_county_count
    FROM states
    WHERE state = 'WA'
    GROUP BY load_id, county
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY top_county_count DESC, top_county) = 1
)
SELECT runs.load_id, status, offered, ifnull(added, 0) AS inserted,
       if(status = 'loaded', offered - inserted, 0) AS updated, ifnull(table_rows, 0) AS table_rows,
       NOT skip_reports AND status <> 'failed' AS reported, top_county, top_county_count
FROM runs
LEFT JOIN sizes USING (load_id)
LEFT JOIN leaders ON leaders.load_id = runs.load_id AND NOT skip_reports AND status <> 'failed'
