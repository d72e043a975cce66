-- uses: watch_seconds, heart_rate_seconds
SELECT watch.*, ecg.ts AS ecg_ts, ecg.bpm AS ecg_bpm, date_diff('second', watch.ts, ecg.ts)::INT AS offset_s
FROM watch_seconds AS watch
LEFT JOIN (FROM heart_rate_seconds WHERE source = 'biosignalsplux') AS ecg
    ON ecg.subject_id = watch.subject_id
        AND ecg.ts BETWEEN watch.ts - INTERVAL 5 SECOND AND watch.ts + INTERVAL 5 SECOND
QUALIFY row_number() OVER (PARTITION BY watch.subject_id, watch.source, watch.ts ORDER BY abs(offset_s), offset_s) = 1
