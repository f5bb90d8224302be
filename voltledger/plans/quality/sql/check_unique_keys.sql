SELECT load_id, dol_vehicle_id, sum(n)::BIGINT AS records,
       min(first_seq) AS first_seq, max(last_seq) AS last_seq, count(*) AS versions
FROM (
    SELECT * EXCLUDE (seq, updated_at),
           count(DISTINCT seq) AS n, min(seq) AS first_seq, max(seq) AS last_seq
    FROM feed_records
    WHERE dol_vehicle_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING records > 1
