-- uses: accelerometer_samples
WITH marked AS (
    SELECT subject_id, ts,
           CASE WHEN ts <= lag(ts) OVER (PARTITION BY subject_id ORDER BY ts) + INTERVAL 150 SECOND
                THEN 0 ELSE 1 END AS opens
    FROM accelerometer_samples
    WHERE ts IS NOT NULL
)
SELECT subject_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY ts) AS run FROM marked)
GROUP BY subject_id, run
