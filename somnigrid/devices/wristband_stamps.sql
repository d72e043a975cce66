-- The readable times of all wristband rows, with the accelerometer as channel Acc.
-- uses: accelerometer_samples, channel_samples
SELECT subject_id, source_file, 'Acc' AS channel, ts_machine, ts FROM accelerometer_samples WHERE ts IS NOT NULL
UNION ALL
SELECT subject_id, source_file, channel, ts_machine, ts FROM channel_samples WHERE ts IS NOT NULL
