-- uses: accelerometer_samples, channel_samples
SELECT subject_id, signal_name, time_bucket(INTERVAL 30 SECOND, ts) AS bucket_ts, count(*) AS sample_count,
       median(value) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT subject_id, ts, unnest(['ax', 'ay', 'az']) AS signal_name, unnest([ax, ay, az]) AS value
    FROM accelerometer_samples
    UNION ALL
    SELECT subject_id, ts, channel, reading FROM channel_samples WHERE channel <> 'Hr' OR reading BETWEEN 40 AND 200
)
WHERE ts IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
