WITH raw_records AS ${read_export_records}
FROM ${cleaned_records}
