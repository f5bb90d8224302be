SELECT file_id, (generate_subscripts(elements, 1) - 1)::INTEGER AS record_no, unnest(elements) AS cells
FROM (SELECT file_id, records -> '$[*]' AS elements FROM ${export_sections} WHERE file_fault IS NULL)
