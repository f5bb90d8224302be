WITH stored AS (FROM registrations), offered AS ${offered_exports}
FROM ${merged_table}
