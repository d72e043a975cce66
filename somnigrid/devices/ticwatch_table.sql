-- uses: ticwatch_lines
SELECT subject_id, ts, hr_ticwatch FROM ticwatch_lines WHERE ts IS NOT NULL
