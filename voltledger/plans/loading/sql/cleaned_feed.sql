WITH raw_records AS (SELECT DISTINCT * FROM feed_records)
FROM ${cleaned_records}
