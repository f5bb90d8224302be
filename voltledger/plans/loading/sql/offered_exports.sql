SELECT records.*, file_id AS load_id, record_no AS place, fetched_at AS created_at
FROM ${cleaned_exports} records
JOIN export_files USING (file_id)
