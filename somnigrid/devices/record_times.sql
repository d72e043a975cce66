-- The file and time of every record of every raw table; the time is null if unreadable.
-- uses: accelerometer_samples, channel_samples, emfit_lines, polar_lines
-- uses: ticwatch_lines, fitbit_lines, applewatch_lines, ecg_lines
SELECT 'empatica_acc' AS table_name, subject_id, source_file, ts FROM accelerometer_samples
UNION ALL SELECT 'empatica_channels', subject_id, source_file, ts FROM channel_samples
UNION ALL SELECT 'emfit_files', subject_id, source_file, ts FROM emfit_lines
UNION ALL SELECT 'polar_files', subject_id, source_file, CASE WHEN year(ts) < 2100 THEN ts END FROM polar_lines
UNION ALL SELECT 'ticwatch_rows', subject_id, source_file, ts FROM ticwatch_lines
UNION ALL SELECT 'fitbit_rows', subject_id, source_file, ts FROM fitbit_lines
UNION ALL SELECT 'applewatch_rows', subject_id, source_file, ts FROM applewatch_lines
UNION ALL SELECT 'ecg_rows', subject_id, source_file, ts FROM ecg_lines
