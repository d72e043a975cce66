-- Every Ticwatch row with its time, null if unreadable.
SELECT subject_id, source_file,
       CASE WHEN start_ms >= 0 AND start_ms < 4102444800000 THEN epoch_ms(start_ms) END AS ts,
       CASE WHEN isfinite(hr) THEN hr END AS hr_ticwatch
FROM ticwatch_rows
