-- uses: channel_samples
WITH beats AS (
    SELECT subject_id, ts, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_ts, min(reading) AS ibi
    FROM channel_samples
    WHERE channel = 'Ibi' AND ts IS NOT NULL AND reading BETWEEN 0.3 AND 1.5
    GROUP BY ALL
), changes AS (
    SELECT *, CASE WHEN abs(date_diff('microsecond', lag(ts) OVER along, ts) / 1e6 - ibi) <= 0.05
                   THEN 1000 * (ibi - lag(ibi) OVER along) END AS change_ms
    FROM beats
    WINDOW along AS (PARTITION BY subject_id, bucket_ts ORDER BY ts)
)
SELECT subject_id, bucket_ts, count(*) AS beat_count, avg(1000 * ibi) AS mean_ibi_ms,
       stddev_samp(1000 * ibi) AS sdnn_ms,
       count(change_ms) AS pair_count, sqrt(avg(change_ms ** 2)) AS rmssd_ms, avg((abs(change_ms) > 50)::INT) AS pnn50
FROM changes
GROUP BY ALL
HAVING beat_count >= 30
