-- uses: heart_rate_seconds
WITH strap AS (
    SELECT subject_id, ts, bpm FROM heart_rate_seconds WHERE source = 'polarh10'
), marked AS (
    SELECT subject_id, ts, bpm, bpm - later_bpm AS fall,
           CASE WHEN ts <= lag(ts) OVER (PARTITION BY subject_id ORDER BY ts) + INTERVAL 600 SECOND
                THEN 0 ELSE 1 END AS opens
    FROM strap
    LEFT JOIN (SELECT subject_id, ts - INTERVAL 60 SECOND AS ts, bpm AS later_bpm FROM strap) USING (subject_id, ts)
)
SELECT subject_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (bpm < 110) AS easy_s,
       count(*) FILTER (bpm >= 110 AND bpm < 150) AS moderate_s, count(*) FILTER (bpm >= 150) AS hard_s,
       max(bpm) AS peak_bpm, first(ts ORDER BY bpm DESC, ts) AS peak_ts,
       max(fall) AS recovery_bpm, first(ts ORDER BY fall DESC, ts) FILTER (fall IS NOT NULL) AS recovery_ts
FROM (SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY ts) AS run FROM marked)
GROUP BY subject_id, run
