-- uses: applewatch_lines
SELECT subject_id, ts, hr_applewatch, source_file,
       count(DISTINCT source_file) OVER (PARTITION BY subject_id, ts) AS export_count
FROM applewatch_lines LEFT JOIN export_files USING (source_file)
WHERE ts IS NOT NULL AND hr_applewatch IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subject_id, ts ORDER BY modified_at DESC NULLS LAST, source_file DESC, hr_applewatch DESC
) = 1
