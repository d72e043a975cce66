-- uses: heart_rate_seconds
WITH strap AS (SELECT subject_id, ts, bpm FROM heart_rate_seconds WHERE source = 'polarh10')
SELECT subject_id, ts, bpm, count(*) OVER last_minute AS window_count, avg(bpm) OVER last_minute AS mean_bpm,
       min(bpm) OVER last_minute AS min_bpm, max(bpm) OVER last_minute AS max_bpm, bpm - earlier_bpm AS change_60s
FROM strap
LEFT JOIN (SELECT subject_id, ts + INTERVAL 60 SECOND AS ts, bpm AS earlier_bpm FROM strap) USING (subject_id, ts)
WINDOW last_minute AS (PARTITION BY subject_id ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING)
