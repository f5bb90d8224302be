WITH stored AS (FROM registrations), offered AS ${offered_feed}
FROM ${merged_table}
