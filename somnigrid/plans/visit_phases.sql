-- uses: accelerometer_samples, polar_table
WITH worn AS (
    SELECT DISTINCT subject_id, date_trunc('second', ts) AS t0
    FROM accelerometer_samples WHERE ts IS NOT NULL AND ax IS NOT NULL
), starts AS (
    SELECT * FROM worn
    QUALIFY coalesce(t0 > lag(t0) OVER (PARTITION BY subject_id ORDER BY t0) + INTERVAL 6 HOUR, true)
), visits AS (
    SELECT *, (row_number() OVER (PARTITION BY subject_id ORDER BY t0))::INT AS visit_no FROM starts
)
SELECT subject_id, visit_no, 'resting' AS phase, t0 AS lo, t0 + INTERVAL 30 MINUTE AS hi FROM visits
UNION ALL
SELECT subject_id, visit_no, 'sleeping', t0 + INTERVAL 35 MINUTE, t0 + INTERVAL 125 MINUTE FROM visits
UNION ALL
SELECT visits.subject_id, visit_no, 'activity', min(ts), max(ts)
FROM polar_table ASOF JOIN visits ON polar_table.subject_id = visits.subject_id AND ts >= t0
WHERE year(ts) < 2100 AND hr_polarh10 BETWEEN 40 AND 200
GROUP BY ALL
