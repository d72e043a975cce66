-- uses: polar_sections, polar_lines
SELECT source_file, subject_id, nullif(sport, '') AS sport, start_ts, start_ts + to_seconds(len(body)) AS end_ts,
       len(body) AS sample_count, coalesce(valid, 0) AS valid_count,
       CASE WHEN start_ts IS NULL THEN 'bad_start' WHEN len(body) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM polar_sections
LEFT JOIN (
    SELECT source_file, count(*) AS valid FROM polar_lines WHERE hr_polarh10 BETWEEN 40 AND 200 GROUP BY ALL
) USING (source_file)
