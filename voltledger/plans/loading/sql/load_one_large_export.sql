WITH export_files AS (
    SELECT download_id AS file_id, max(fetched_at) AS fetched_at,
           string_agg(content, '' ORDER BY chunk_id) AS body
    FROM download_chunks
    GROUP BY download_id
)
FROM ${load_export_files}
