WITH raw_records AS (SELECT DISTINCT * FROM pending_records),
cleaned AS MATERIALIZED ${cleaned_records},
loads AS (
    SELECT load_id, count(*) AS records, bool_and(faults = '') AS sound,
           (SELECT count(*) FROM registrations) AS stored_rows
    FROM cleaned
    GROUP BY load_id
), cells AS (
    SELECT load_id AS source_load,
           unnest(['county', 'city', 'state', 'zip_code', 'make', 'model', 'ev_type',
                   'electric_range', 'base_msrp', 'electric_utility']) AS field_name,
           unnest([county, city, state, zip_code, make, model, ev_type,
                   electric_range::VARCHAR, base_msrp::VARCHAR, electric_utility]) AS cell
    FROM (FROM cleaned UNION ALL BY NAME FROM registrations)
), differences AS (
    SELECT loads.*, field_name,
           abs(count(*) FILTER (source_load = load_id) * stored_rows
               - count(*) FILTER (source_load IS NULL) * records) AS apart
    FROM loads
    JOIN cells ON source_load IS NULL OR source_load = load_id
    GROUP BY load_id, records, sound, stored_rows, field_name, cell
), gaps AS (
    SELECT load_id, field_name, records, sound, stored_rows,
           ifnull(max(apart) / nullif(records * stored_rows, 0), 0) AS gap,
           10 * max(apart) > records * stored_rows AS drifted
    FROM differences
    GROUP BY load_id, field_name, records, sound, stored_rows
), judged AS MATERIALIZED (
    SELECT *, CASE WHEN NOT sound THEN 'rejected'
                   WHEN bool_or(drifted) OVER (PARTITION BY load_id) THEN 'held'
                   ELSE 'loaded' END AS status
    FROM gaps
), inserted AS (
    SELECT min(load_id) AS first_load
    FROM cleaned ANTI JOIN registrations USING (dol_vehicle_id)
    WHERE load_id IN (SELECT load_id FROM judged WHERE status = 'loaded')
    GROUP BY dol_vehicle_id, if(dol_vehicle_id IS NULL, seq, 0)
)
SELECT load_id, field_name, records, gap, drifted, status,
       stored_rows + (SELECT count(*) FROM inserted WHERE first_load <= load_id) AS table_rows
FROM judged
