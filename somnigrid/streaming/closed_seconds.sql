-- A second closes 30 seconds after its end, by the server's clock.
-- uses: feed_samples
SELECT subject_id, channel, date_trunc('second', ts) AS ts, count(*) FILTER (NOT late AND NOT early) AS row_count,
       median(reading) FILTER (NOT late AND NOT early AND (channel <> 'Hr' OR reading BETWEEN 40 AND 200))
           AS median_value,
       count(*) FILTER (late) AS late_count, count(*) FILTER (early) AS early_count
FROM (
    SELECT *, arrived_at >= date_trunc('second', ts) + INTERVAL 31 SECONDS AS late,
           ts > arrived_at + INTERVAL 30 SECONDS AS early
    FROM feed_samples
)
GROUP BY 1, 2, 3
