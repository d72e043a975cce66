-- What stage one stores of every subject and device.
-- uses: empatica_table, emfit_table, ticwatch_table, polar_table, fitbit_table, applewatch_table
SELECT subject_id, device, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       count(hr) AS hr_count, avg(hr) AS hr_mean
FROM (
    SELECT subject_id, 'empatica' AS device, ts, hr_empatica AS hr FROM empatica_table
    UNION ALL SELECT subject_id, 'emfitqs', ts, hr_emfitqs FROM emfit_table
    UNION ALL SELECT subject_id, 'ticwatch', ts, hr_ticwatch FROM ticwatch_table
    UNION ALL SELECT subject_id, 'polarh10', ts, hr_polarh10 FROM polar_table
    UNION ALL SELECT subject_id, 'fitbit', ts, hr_fitbit FROM fitbit_table
    UNION ALL SELECT subject_id, 'applewatch', ts, hr_applewatch FROM applewatch_table
)
GROUP BY ALL
