-- Every record of the eight sources that has a readable time, with its unmasked rate.
-- uses: channel_samples, emfit_table, polar_table, ticwatch_table, fitbit_table, applewatch_table, ecg_table
SELECT subject_id, 'empatica' AS source, ts, reading AS bpm FROM channel_samples WHERE channel = 'Hr' AND ts IS NOT NULL
UNION ALL
SELECT subject_id, 'ibi_empatica', ts, 60 / nullif(reading, 0)
FROM channel_samples WHERE channel = 'Ibi' AND ts IS NOT NULL
UNION ALL SELECT subject_id, 'emfitqs', ts, hr_emfitqs FROM emfit_table
UNION ALL SELECT subject_id, 'polarh10', ts, hr_polarh10 FROM polar_table WHERE year(ts) < 2100
UNION ALL SELECT subject_id, 'ticwatch', ts, hr_ticwatch FROM ticwatch_table
UNION ALL SELECT subject_id, 'fitbit', ts, hr_fitbit FROM fitbit_table
UNION ALL SELECT subject_id, 'applewatch', ts, hr_applewatch FROM applewatch_table
UNION ALL SELECT subject_id, 'biosignalsplux', ts, hr_biosignalsplux FROM ecg_table
