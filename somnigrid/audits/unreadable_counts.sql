-- uses: record_times
SELECT table_name, subject_id, source_file, count(*) AS record_count, count(*) - count(ts) AS rejected_count
FROM record_times
GROUP BY ALL
HAVING rejected_count > 0
