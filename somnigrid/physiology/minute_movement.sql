-- uses: accelerometer_samples
SELECT subject_id, date_trunc('minute', ts) AS minute_ts,
       coalesce(stddev_pop(vectora) / nullif(avg(vectora), 0), 0) AS movement
FROM accelerometer_samples
WHERE ts IS NOT NULL AND vectora IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 8
