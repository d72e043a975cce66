-- Files come in three deliveries, by a hash of their path. A second closes one delivery after that of its first row.
-- uses: channel_samples
SELECT subject_id, channel, ts, count(*) FILTER (NOT late) AS row_count,
       median(reading) FILTER (NOT late AND (channel <> 'Hr' OR reading BETWEEN 40 AND 200)) AS median_value,
       count(*) FILTER (late) AS late_count
FROM (
    SELECT *, delivery > 1 + min(delivery) OVER (PARTITION BY subject_id, ts) AS late
    FROM (
        SELECT * REPLACE (date_trunc('second', ts) AS ts), ('0x' || left(md5(source_file), 4))::INT % 3 AS delivery
        FROM channel_samples
        WHERE ts IS NOT NULL
    )
)
GROUP BY 1, 2, 3
