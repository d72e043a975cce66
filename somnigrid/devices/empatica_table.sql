-- The wristband's eight channels, joined on exactly equal stamps.
-- uses: labelled_samples, channel_samples
WITH instants AS (
    SELECT subject_id, ts_machine, ts FROM channel_samples
    WHERE ts IS NOT NULL AND channel IN ('Batt', 'Bvp', 'Gsr', 'Hr', 'Ibi', 'Tag', 'Tmp')
    UNION
    SELECT subject_id, ts_machine, ts FROM labelled_samples
)
SELECT subject_id, instants.ts, acc.* EXCLUDE (subject_id, source_file, ts_machine, ts),
       batt.reading AS batt_empatica, bvp.reading AS bvp_empatica, gsr.reading AS gsr_empatica,
       hr.reading AS hr_empatica, ibi.reading AS ibi_empatica, tag.reading AS tag_empatica,
       tmp.reading AS temp_empatica, 60 / nullif(ibi.reading, 0) AS hr_ibi_empatica
FROM instants
LEFT JOIN labelled_samples AS acc USING (subject_id, ts_machine)
LEFT JOIN (FROM channel_samples WHERE channel = 'Batt') AS batt USING (subject_id, ts_machine)
LEFT JOIN (FROM channel_samples WHERE channel = 'Bvp') AS bvp USING (subject_id, ts_machine)
LEFT JOIN (FROM channel_samples WHERE channel = 'Gsr') AS gsr USING (subject_id, ts_machine)
LEFT JOIN (FROM channel_samples WHERE channel = 'Hr') AS hr USING (subject_id, ts_machine)
LEFT JOIN (FROM channel_samples WHERE channel = 'Ibi') AS ibi USING (subject_id, ts_machine)
LEFT JOIN (FROM channel_samples WHERE channel = 'Tag') AS tag USING (subject_id, ts_machine)
LEFT JOIN (FROM channel_samples WHERE channel = 'Tmp') AS tmp USING (subject_id, ts_machine)
