WITH cells AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM registrations)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), judged AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text, value, n,
           regexp_full_match(value, '[\t-\r\x85\pZ]*') AS blank,
           regexp_matches(value, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]\z') AND NOT blank AS padded
    FROM (DESCRIBE registrations) LEFT JOIN cells USING (column_name)
)
SELECT column_name, ifnull(sum(n), 0)::BIGINT AS row_count,
       ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       sum(if(blank, n, 0)) FILTER (is_text)::BIGINT AS blank_count,
       sum(if(padded, n, 0)) FILTER (is_text)::BIGINT AS padded_count,
       max(length(value)) FILTER (is_text)::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (is_text AND value IS NOT NULL) AS top_value,
       max(n) FILTER (is_text AND value IS NOT NULL) AS top_count
FROM judged
GROUP BY ALL
