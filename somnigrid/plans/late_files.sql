SELECT source_file
FROM export_files
QUALIFY modified_at > min(modified_at) OVER (PARTITION BY split_part(source_file, '/', 1)) + INTERVAL 7 DAY
