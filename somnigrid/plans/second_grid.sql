-- All device tables stacked, heart rates masked, and every measure reduced to its median per second.
-- uses: empatica_table, emfit_table, ticwatch_table, polar_table, fitbit_table, applewatch_table, ecg_table
WITH stacked AS (
    SELECT * EXCLUDE (pa_lvl_ax_empatica, pa_lvl_ay_empatica, pa_lvl_az_empatica, pa_lvl_vectora_empatica)
    FROM empatica_table
    UNION ALL BY NAME FROM emfit_table
    UNION ALL BY NAME FROM ticwatch_table
    UNION ALL BY NAME FROM polar_table
    UNION ALL BY NAME SELECT * EXCLUDE (pa_lvl_fitbit) FROM fitbit_table
    UNION ALL BY NAME FROM applewatch_table
    UNION ALL BY NAME SELECT * EXCLUDE (source_file) FROM ecg_table
), medians AS (
    SELECT subject_id, date_trunc('second', ts) AS ts,
           median(CASE WHEN COLUMNS('^hr_') BETWEEN 40 AND 200 THEN COLUMNS('^hr_') END),
           median(COLUMNS(lambda name: name NOT IN ('subject_id', 'ts') AND NOT prefix(name, 'hr_'))::DOUBLE)
    FROM stacked
    GROUP BY 1, 2
)
SELECT subject_id, ts, (hour(ts) * 3600 + minute(ts) * 60 + second(ts))::INT AS time_of_day,
       act_emfitqs, ax_empatica, ax_empatica_abs, ay_empatica, ay_empatica_abs, az_empatica, az_empatica_abs,
       batt_empatica, bvp_empatica, fairlyactive_fitbit, gsr_empatica, hr_applewatch, hr_biosignalsplux, hr_emfitqs,
       hr_empatica, hr_fitbit, hr_ibi_empatica, hr_polarh10, hr_ticwatch, ibi_empatica, lightlyactive_fitbit,
       pa_lvl_ax_empatica_encoded, pa_lvl_ay_empatica_encoded, pa_lvl_az_empatica_encoded, pa_lvl_fitbit_encoded,
       pa_lvl_vectora_empatica_encoded, rr_emfitqs, sedentary_fitbit, tag_empatica, temp_empatica, vectora_empatica,
       veryactive_fitbit
FROM medians
