-- uses: polar_lines
SELECT source_file, sample_no, subject_id, ts, hr_polarh10 FROM polar_lines WHERE ts IS NOT NULL
