-- uses: channel_samples, feed_samples
WITH exported AS (
    SELECT DISTINCT subject_id, channel, ts, coalesce(reading, 'inf'::DOUBLE) AS reading, true AS in_files
    FROM channel_samples WHERE ts IS NOT NULL
), received AS (
    SELECT subject_id, channel, ts, coalesce(reading, 'inf'::DOUBLE) AS reading,
           count(DISTINCT arrived_at) AS arrivals, date_diff('microsecond', ts, min(arrived_at)) / 1e6 AS delay
    FROM feed_samples GROUP BY 1, 2, 3, 4
)
SELECT subject_id, channel, date_trunc('hour', ts) AS hour_ts, count(delay) FILTER (in_files) AS matched_count,
       count(*) FILTER (delay IS NULL) AS lost_count, count(*) FILTER (in_files IS NULL) AS stray_count,
       count(*) FILTER (arrivals > 1) AS resent_count,
       median(delay) FILTER (in_files) AS median_delay_s, max(delay) FILTER (in_files) AS max_delay_s
FROM exported FULL JOIN received USING (subject_id, channel, ts, reading)
GROUP BY 1, 2, 3
