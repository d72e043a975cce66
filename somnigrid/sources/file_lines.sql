-- Every whole file as a list of its non-blank lines, each a list of its unquoted fields.
SELECT table_name, subject_id, source_file, [
    [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(rtrim(line, chr(13)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]
    FOR line IN string_split(csv_text, chr(10)) IF regexp_matches(line, '\S')
] AS lines
FROM (
    SELECT 'emfit_files' AS table_name, subject_id, source_file, csv_text FROM emfit_files
    UNION ALL
    SELECT 'polar_files', subject_id, source_file, csv_text FROM polar_files
)
