WITH stored AS (FROM registrations WHERE false), offered AS ${offered_feed}
FROM ${merged_table}
