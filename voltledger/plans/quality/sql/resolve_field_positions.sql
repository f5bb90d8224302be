SELECT file_id, descriptor ->> '$.fieldName' AS field_name,
       max(place)::INTEGER AS cell_index, count(*)::INTEGER AS descriptors
FROM (
    SELECT file_id, generate_subscripts(elements, 1) - 1 AS place, unnest(elements) AS descriptor
    FROM (SELECT file_id, descriptors -> '$[*]' AS elements FROM ${export_sections} WHERE file_fault IS NULL)
)
WHERE json_type(descriptor, '$.fieldName') = 'VARCHAR'
  AND (descriptor -> '$.flags')::VARCHAR IS DISTINCT FROM '["hidden"]'
GROUP BY ALL
