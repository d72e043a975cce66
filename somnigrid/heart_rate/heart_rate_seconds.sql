-- uses: heart_rate_readings
SELECT subject_id, source, date_trunc('second', ts) AS ts, median(bpm) AS bpm, count(*) AS reading_count
FROM heart_rate_readings
WHERE bpm BETWEEN 40 AND 200
GROUP BY 1, 2, 3
