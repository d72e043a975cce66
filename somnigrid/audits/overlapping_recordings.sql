-- uses: record_times
WITH spans AS (
    SELECT table_name, subject_id, source_file, date_trunc('second', min(ts)) AS lo, date_trunc('second', max(ts)) AS hi
    FROM record_times
    WHERE table_name IN ('polar_files', 'ticwatch_rows', 'fitbit_rows', 'applewatch_rows')
    GROUP BY ALL
)
SELECT table_name, subject_id, a.source_file AS first_file, b.source_file AS second_file,
       greatest(a.lo, b.lo) AS overlap_from, least(a.hi, b.hi) AS overlap_to,
       date_diff('second', overlap_from, overlap_to) + 1 AS overlap_seconds
FROM spans AS a JOIN spans AS b USING (table_name, subject_id)
WHERE a.source_file < b.source_file AND a.lo <= b.hi AND b.lo <= a.hi
