-- uses: late_files
WITH earlier AS (
    WITH empatica_acc AS (FROM main.empatica_acc ANTI JOIN late_files USING (source_file)),
    empatica_channels AS (FROM main.empatica_channels ANTI JOIN late_files USING (source_file)),
    emfit_files AS (FROM main.emfit_files ANTI JOIN late_files USING (source_file)),
    polar_files AS (FROM main.polar_files ANTI JOIN late_files USING (source_file)),
    ticwatch_rows AS (FROM main.ticwatch_rows ANTI JOIN late_files USING (source_file)),
    fitbit_rows AS (FROM main.fitbit_rows ANTI JOIN late_files USING (source_file)),
    applewatch_rows AS (FROM main.applewatch_rows ANTI JOIN late_files USING (source_file)),
    ecg_rows AS (FROM main.ecg_rows ANTI JOIN late_files USING (source_file))
    FROM (<<training_set>>)
),
releases AS (
    SELECT number, folder, subject_id, ts,
           list_value(*COLUMNS(* EXCLUDE (number, folder, subject_id, ts, time_of_day))) AS measures
    FROM (SELECT 1 AS number, * FROM earlier UNION ALL SELECT 2, * FROM (<<training_set>>))
),
paired AS (
    SELECT folder, subject_id, max(measures) FILTER (number = 1) AS was, max(measures) FILTER (number = 2) AS now
    FROM releases
    GROUP BY folder, subject_id, ts
),
compared AS (
    SELECT *, list_bool_or(list_transform(
        list_zip(was, now),
        lambda pair: coalesce(abs(pair[1] - pair[2]) > 1e-9, (pair[1] IS NULL) <> (pair[2] IS NULL))
    )) AS differs
    FROM paired
)
SELECT folder, subject_id,
       count(*) FILTER (was IS NULL) AS added_count,
       count(*) FILTER (now IS NULL) AS removed_count,
       count(*) FILTER (was IS NOT NULL AND now IS NOT NULL AND differs) AS changed_count,
       count(*) FILTER (was IS NOT NULL AND now IS NOT NULL AND NOT differs) AS unchanged_count
FROM compared
GROUP BY ALL
