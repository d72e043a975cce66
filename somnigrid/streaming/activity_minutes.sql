-- uses: accelerometer_samples
SELECT subject_id, date_trunc('minute', ts) AS minute_ts, count(*) AS sample_count,
       1920 * avg(vectora) AS activity_count,
       CASE WHEN activity_count < 100 THEN 1 WHEN activity_count < 1952 THEN 2 WHEN activity_count < 5725 THEN 3
            WHEN activity_count < 9499 THEN 4 ELSE 5 END AS level_code
FROM (SELECT DISTINCT subject_id, ts_machine, ts, ax, ay, az, vectora FROM accelerometer_samples)
WHERE ts IS NOT NULL AND vectora IS NOT NULL
GROUP BY 1, 2
