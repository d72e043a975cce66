-- uses: ecg_lines
SELECT * FROM ecg_lines
WHERE ts IS NOT NULL AND NOT suffix(source_file, '_raw.csv') AND NOT suffix(source_file, '_biosppy.csv')
