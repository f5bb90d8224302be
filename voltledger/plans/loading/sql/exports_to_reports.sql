WITH stored AS (FROM registrations WHERE false), offered AS ${offered_exports}
FROM (WITH registrations AS MATERIALIZED ${merged_table} FROM ${run_all_reports})
