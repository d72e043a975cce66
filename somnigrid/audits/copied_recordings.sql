WITH contents AS (
    SELECT 'emfit_files' AS table_name, subject_id, source_file, csv_text AS content FROM emfit_files
    UNION ALL
    SELECT 'polar_files', subject_id, source_file, csv_text FROM polar_files
    UNION ALL
    SELECT 'empatica_channels', subject_id, source_file,
           list_sort(list((channel, ts_machine + 0, ts_empt + 0, reading + 0)::VARCHAR))::VARCHAR
    FROM empatica_channels
    GROUP BY ALL
)
SELECT table_name, subject_id, source_file,
       min(source_file) OVER copies AS original_file, count(*) OVER copies AS group_size
FROM contents
WINDOW copies AS (PARTITION BY table_name, subject_id, content)
QUALIFY source_file <> original_file
