-- uses: accelerometer_samples, polar_table
WITH starts AS (
    SELECT subject_id, date_trunc('second', min(ts)) AS t0
    FROM accelerometer_samples WHERE ts IS NOT NULL AND ax IS NOT NULL GROUP BY ALL
), bounds AS (
    SELECT subject_id, 'resting' AS phase, t0 AS lo, t0 + INTERVAL 30 MINUTE AS hi FROM starts
    UNION ALL SELECT subject_id, 'sleeping', t0 + INTERVAL 35 MINUTE, t0 + INTERVAL 125 MINUTE FROM starts
    UNION ALL
    SELECT subject_id, 'activity', min(ts), max(ts)
    FROM polar_table WHERE year(ts) < 2100 AND hr_polarh10 BETWEEN 40 AND 200 GROUP BY ALL
)
SELECT *, greatest(date_diff('second', lo, hi) - 1, 0) AS inner_seconds FROM bounds
