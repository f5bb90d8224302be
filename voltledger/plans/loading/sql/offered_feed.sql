SELECT records.*, seq AS place, started_at AS created_at
FROM ${cleaned_feed} records
LEFT JOIN load_runs USING (load_id)
