-- uses: ticwatch_table, fitbit_table, ecg_table
SELECT subject_id, date_trunc('second', ts) AS ts,
       median(CASE WHEN COLUMNS('^hr_') BETWEEN 40 AND 200 THEN COLUMNS('^hr_') END)
FROM (FROM ticwatch_table UNION ALL BY NAME FROM fitbit_table UNION ALL BY NAME FROM ecg_table)
GROUP BY 1, 2
