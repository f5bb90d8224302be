WITH sections AS MATERIALIZED ${export_sections},
counts AS (
    SELECT file_id, file_fault, count(record_no) AS records,
           count(record_no) FILTER (json_type(cells) IS DISTINCT FROM 'ARRAY'
               OR json_array_length(cells) <> json_array_length(descriptors)) AS misshapen,
           count(*) FILTER (faults <> '') AS invalid
    FROM (SELECT * EXCLUDE (records) FROM sections)
    LEFT JOIN ${export_cells} USING (file_id)
    LEFT JOIN ${cleaned_exports} USING (file_id, record_no)
    GROUP BY ALL
)
SELECT file_id, ifnull(file_fault, if(invalid > 0, 'invalid', 'ok')) AS status,
       if(file_fault IS NULL, records, NULL) AS records,
       if(file_fault IS NULL, misshapen, NULL) AS misshapen_records,
       if(file_fault IS NULL, invalid, NULL) AS invalid_records,
       if(body <> '', min(file_id) OVER (PARTITION BY body), NULL) AS first_copy_id
FROM export_files JOIN counts USING (file_id)
