-- uses: applewatch_lines
WITH rates AS (
    SELECT subject_id, ts, max(hr_applewatch) AS bpm
    FROM applewatch_lines WHERE ts IS NOT NULL AND hr_applewatch BETWEEN 40 AND 200 GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN lag(bpm) OVER along >= 140 AND ts <= lag(ts) OVER along + INTERVAL 30 SECOND
                   THEN 0 ELSE 1 END AS opens
    FROM rates
    WINDOW along AS (PARTITION BY subject_id ORDER BY ts)
)
SELECT subject_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS second_count, max(bpm) AS peak_bpm
FROM (SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY ts) AS run FROM marked WHERE bpm >= 140)
GROUP BY subject_id, run
HAVING last_ts >= first_ts + INTERVAL 60 SECOND
