SELECT file_id,
    first(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS original_file_id,
    octet_length(content) AS n_bytes,
    count(*) OVER (PARTITION BY content) AS deliveries
FROM export_files
QUALIFY file_id != original_file_id
