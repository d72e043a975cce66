-- uses: heart_rate_seconds, phase_bounds
WITH subject_means AS (
    SELECT subject_id, source, floor(date_diff('second', lo, ts) / 60)::INT AS protocol_minute, avg(bpm) AS bpm
    FROM heart_rate_seconds JOIN phase_bounds USING (subject_id)
    WHERE phase = 'resting'
    GROUP BY ALL
)
SELECT source, protocol_minute, count(*) AS subject_count, avg(bpm) AS mean_bpm,
       quantile_cont(bpm, 0.1) AS p10_bpm, quantile_cont(bpm, 0.5) AS p50_bpm, quantile_cont(bpm, 0.9) AS p90_bpm
FROM subject_means
WHERE protocol_minute BETWEEN 0 AND 124
GROUP BY ALL
