-- What reading the exported CSV files back gives.
-- uses: emfit_table, ticwatch_table, polar_table
SELECT subject_id, device,
       row_number() OVER (PARTITION BY subject_id, device ORDER BY ts, hr NULLS LAST) - 1 AS row_index, ts, hr
FROM (
    SELECT subject_id, 'emfitqs' AS device, ts, hr_emfitqs AS hr FROM emfit_table
    UNION ALL SELECT subject_id, 'ticwatch', ts, hr_ticwatch FROM ticwatch_table
    UNION ALL SELECT subject_id, 'polarh10', ts, hr_polarh10 FROM polar_table
)
