WITH final_table AS MATERIALIZED ${load_feed_records},
loads AS (
    SELECT load_id, count(*) AS records, bool_and(faults = '') AS sound,
           (SELECT ifnull(max(id), 0) FROM registrations)
               + sum(if(bool_and(faults = ''), count(*), 0)) OVER (ORDER BY load_id) AS last_id
    FROM ${cleaned_feed}
    GROUP BY load_id
)
SELECT load_id, if(sound, 'committed', 'rolled_back') AS status, records,
       count(id) AS table_rows, count(id) FILTER (dol_vehicle_id IS NULL) AS keyless_rows,
       max(id) AS max_id
FROM loads
LEFT JOIN final_table ON id <= last_id
GROUP BY ALL
