WITH labels AS (
    FROM (
        SELECT NULL AS load_id, state, county, make, cafv_type, electric_utility FROM registrations
        UNION ALL
        SELECT DISTINCT ON (seq) load_id, state, county, make, cafv_type, electric_utility
        FROM feed_records
    ) UNPIVOT INCLUDE NULLS (label FOR field_name IN (COLUMNS(* EXCLUDE (load_id))))
), shares AS (
    SELECT load_id, field_name, label,
           (sum(count(*)) OVER (PARTITION BY load_id, field_name))::BIGINT AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY load_id, field_name) AS share
    FROM labels
    GROUP BY load_id, field_name, label
), gains AS (
    SELECT offered.*, greatest(offered.share - ifnull(stored.share, 0), 0) AS gain
    FROM (FROM shares WHERE load_id IS NOT NULL) offered
    LEFT JOIN (FROM shares WHERE load_id IS NULL) stored
        ON offered.field_name = stored.field_name AND offered.label IS NOT DISTINCT FROM stored.label
)
SELECT load_id, field_name, records, sum(gain) AS distance,
       first(label ORDER BY gain DESC, label NULLS FIRST) AS top_gainer, max(gain) AS top_gain
FROM gains
GROUP BY ALL
