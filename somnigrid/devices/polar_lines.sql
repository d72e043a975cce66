-- Every data line of the chest strap with its time, null if the file's start is unreadable.
-- uses: polar_sections
SELECT subject_id, source_file, sample_no, start_ts + to_seconds(sample_no) AS ts,
       CASE WHEN isfinite(try_cast(cells[rate_at] AS DOUBLE)) THEN try_cast(cells[rate_at] AS DOUBLE) END AS hr_polarh10
FROM (
    SELECT subject_id, source_file, start_ts, list_position(header, 'HR (bpm)') AS rate_at,
           unnest(body) AS cells, generate_subscripts(body, 1) AS sample_no
    FROM polar_sections
)
