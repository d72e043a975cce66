-- The count and level of every file, epoch of 1920 samples and signal.
-- uses: accelerometer_samples
WITH numbered AS (
    SELECT *, (row_number() OVER (
        PARTITION BY subject_id, source_file ORDER BY ts_machine, ax NULLS LAST, ay NULLS LAST, az NULLS LAST
    ) - 1) // 1920 AS epoch_no
    FROM accelerometer_samples
    WHERE ts IS NOT NULL
), counted AS (
    SELECT subject_id, source_file, epoch_no, signal_name, min(ts_machine) AS first_stamp, min(ts) AS first_ts,
           max(ts) AS last_ts, count(*) AS sample_count, sum(abs(value)) AS activity_count
    FROM (
        SELECT *, unnest(['ax', 'ay', 'az', 'vectora']) AS signal_name, unnest([ax, ay, az, vectora]) AS value
        FROM numbered
    )
    GROUP BY ALL
), coded AS (
    SELECT *, CASE WHEN activity_count < 100 THEN 1 WHEN activity_count < 1952 THEN 2
                   WHEN activity_count < 5725 THEN 3 WHEN activity_count < 9499 THEN 4
                   WHEN activity_count >= 9499 THEN 5 END AS level_code
    FROM counted
)
SELECT * EXCLUDE (level_code),
       ['Sedentary', 'Light', 'Moderate', 'Vigorous', 'Very Vigorous'][level_code] AS level_name, level_code
FROM coded
