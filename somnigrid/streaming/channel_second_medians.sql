-- uses: channel_samples
SELECT subject_id, channel, date_trunc('second', ts) AS ts, count(*) AS row_count,
       median(reading) FILTER (channel <> 'Hr' OR reading BETWEEN 40 AND 200) AS median_value
FROM channel_samples
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
