WITH fields AS MATERIALIZED ${resolve_field_positions},
pairs AS (
    SELECT file_id, lag(file_id) OVER (ORDER BY file_id) AS previous_file_id
    FROM ${export_sections}
    WHERE file_fault IS NULL
    QUALIFY previous_file_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, field_name, cell_index AS old_index
    FROM pairs JOIN fields ON fields.file_id = previous_file_id
), later AS (
    SELECT pairs.*, field_name, cell_index AS new_index FROM pairs JOIN fields USING (file_id)
)
SELECT file_id, field_name, previous_file_id,
       CASE WHEN old_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'removed' ELSE 'moved' END AS drift,
       old_index, new_index
FROM earlier FULL JOIN later USING (file_id, previous_file_id, field_name)
WHERE old_index IS DISTINCT FROM new_index
