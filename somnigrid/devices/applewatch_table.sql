-- uses: applewatch_lines
SELECT subject_id, ts, hr_applewatch
FROM applewatch_lines
QUALIFY source_file = min(source_file) OVER (PARTITION BY subject_id) AND ts IS NOT NULL
