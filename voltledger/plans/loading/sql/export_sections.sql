SELECT file_id, doc -> '$.meta.view.columns' AS descriptors, doc -> '$.data' AS records,
       CASE WHEN ifnull(body, '') = '' THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN json_type(descriptors) IS DISTINCT FROM 'ARRAY' THEN 'no_columns'
            WHEN json_type(records) IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS file_fault
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM export_files)
