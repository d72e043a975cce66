-- Every chest-strap file with its start, null if unreadable, its data header and its data lines.
-- uses: file_lines
WITH described AS (
    SELECT subject_id, source_file, lines[3] AS header, lines[4:] AS body,
           lines[2][list_position(lines[1], 'Sport')] AS sport,
           lines[2][list_position(lines[1], 'Date')] || '_' || lines[2][list_position(lines[1], 'Start time')] AS clock
    FROM file_lines
    WHERE table_name = 'polar_files'
)
SELECT *, CASE WHEN regexp_full_match(clock, '\d\d?-\d\d?-(19[7-9]\d|20\d\d)_\d\d?:\d\d?:\d\d?')
               THEN try_strptime(clock, '%d-%m-%Y_%H:%M:%S') END AS start_ts
FROM described
