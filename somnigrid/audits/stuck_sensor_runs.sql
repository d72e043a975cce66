-- uses: watch_seconds
WITH marked AS (
    SELECT *, CASE WHEN bpm = lag(bpm) OVER along AND ts <= lag(ts) OVER along + INTERVAL 120 SECOND
                   THEN 0 ELSE 1 END AS opens
    FROM watch_seconds
    WINDOW along AS (PARTITION BY subject_id, source ORDER BY ts)
)
SELECT subject_id, source, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS second_count, min(bpm) AS bpm
FROM (SELECT *, sum(opens) OVER (PARTITION BY subject_id, source ORDER BY ts) AS run FROM marked)
GROUP BY subject_id, source, run
HAVING second_count >= 15 AND last_ts >= first_ts + INTERVAL 120 SECOND
