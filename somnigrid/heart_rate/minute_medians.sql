-- uses: heart_rate_seconds
SELECT subject_id, source, date_trunc('minute', ts) AS minute_ts, median(bpm) AS bpm
FROM heart_rate_seconds GROUP BY ALL
