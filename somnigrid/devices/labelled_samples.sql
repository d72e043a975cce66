-- The accelerometer's features, still with the receiver's stamp.
-- uses: accelerometer_samples, epoch_levels
WITH earliest AS (
    SELECT * FROM epoch_levels
    QUALIFY epoch_no = min(epoch_no) OVER (PARTITION BY subject_id, source_file, first_stamp)
), epoch_labels AS (
    SELECT subject_id, source_file, first_stamp AS ts_machine,
           list(level_name ORDER BY signal_name) AS names, list(level_code ORDER BY signal_name) AS codes
    FROM earliest
    GROUP BY ALL
)
SELECT subject_id, source_file, ts_machine, ts, ax AS ax_empatica, ay AS ay_empatica, az AS az_empatica,
       abs(ax) AS ax_empatica_abs, abs(ay) AS ay_empatica_abs, abs(az) AS az_empatica_abs, vectora AS vectora_empatica,
       names[1] AS pa_lvl_ax_empatica, names[2] AS pa_lvl_ay_empatica,
       names[3] AS pa_lvl_az_empatica, names[4] AS pa_lvl_vectora_empatica,
       codes[1] AS pa_lvl_ax_empatica_encoded, codes[2] AS pa_lvl_ay_empatica_encoded,
       codes[3] AS pa_lvl_az_empatica_encoded, codes[4] AS pa_lvl_vectora_empatica_encoded
FROM accelerometer_samples LEFT JOIN epoch_labels USING (subject_id, source_file, ts_machine)
WHERE ts IS NOT NULL
