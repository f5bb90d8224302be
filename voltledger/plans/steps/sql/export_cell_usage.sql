WITH cells AS (
    SELECT file_id, generate_subscripts(texts, 1) - 1 AS cell_index, unnest(texts) AS text
    FROM (SELECT file_id, cells ->> '$[*]' AS texts FROM ${export_cells})
)
SELECT file_id, cell_index::INTEGER AS cell_index, field_name,
       ifnull(field_name IN (SELECT column_name FROM (DESCRIBE feed_records) OFFSET 3), false) AS is_loaded,
       count(*) AS cells, count(text) AS filled
FROM cells LEFT JOIN ${resolve_field_positions} USING (file_id, cell_index)
GROUP BY file_id, cell_index, field_name
