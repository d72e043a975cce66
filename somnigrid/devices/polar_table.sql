-- uses: polar_lines
SELECT subject_id, ts, hr_polarh10 FROM polar_lines WHERE ts IS NOT NULL
