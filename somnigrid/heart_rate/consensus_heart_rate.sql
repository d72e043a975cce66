-- uses: heart_rate_seconds
WITH per_source AS (
    SELECT subject_id, time_bucket(INTERVAL 10 SECOND, ts) AS bucket_ts, source, median(bpm) AS bpm
    FROM heart_rate_seconds
    GROUP BY ALL
), distances AS (
    SELECT *, round(abs(bpm - median(bpm) OVER (PARTITION BY subject_id, bucket_ts)), 6) AS distance FROM per_source
)
SELECT subject_id, bucket_ts, count(*) AS source_count, median(bpm) AS consensus_bpm,
       min(bpm) AS low_bpm, max(bpm) AS high_bpm,
       CASE WHEN count(*) >= 3 AND max(distance) > 15
            THEN first(source ORDER BY distance DESC, source) END AS stray_source
FROM distances
GROUP BY ALL
