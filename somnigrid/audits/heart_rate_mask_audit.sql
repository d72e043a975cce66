-- uses: heart_rate_readings
SELECT subject_id, source, count(*) AS record_count, count(*) FILTER (bpm IS NULL) AS missing_count,
       count(*) FILTER (bpm < 40) AS low_count, count(*) FILTER (bpm > 200) AS high_count,
       count(*) FILTER (bpm BETWEEN 40 AND 200) AS valid_count
FROM heart_rate_readings
GROUP BY ALL
