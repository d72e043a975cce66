-- uses: ticwatch_table, ecg_table
SELECT DISTINCT subject_id, watch.ts AS watch_ts, ecg.ts AS ecg_ts, hr_ticwatch AS watch_bpm,
       hr_biosignalsplux AS ecg_bpm, hr_ticwatch - hr_biosignalsplux AS error_bpm
FROM ticwatch_table AS watch JOIN ecg_table AS ecg USING (subject_id)
WHERE ecg.ts BETWEEN watch.ts - INTERVAL 5 SECOND AND watch.ts + INTERVAL 5 SECOND
  AND hr_ticwatch BETWEEN 40 AND 200 AND hr_biosignalsplux BETWEEN 40 AND 200
