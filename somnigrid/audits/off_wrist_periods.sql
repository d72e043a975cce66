-- uses: channel_samples
WITH judged AS (
    SELECT subject_id, date_trunc('minute', ts) AS ts, median(reading) FILTER (channel = 'Tmp') AS warmth,
           median(reading) FILTER (channel = 'Gsr') AS conductance, warmth < 30 AND conductance < 0.05 AS is_off
    FROM channel_samples
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
    HAVING warmth IS NOT NULL AND conductance IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN lag(is_off) OVER along AND ts <= lag(ts) OVER along + INTERVAL 5 MINUTE
                   THEN 0 ELSE 1 END AS opens
    FROM judged
    WINDOW along AS (PARTITION BY subject_id ORDER BY ts)
)
SELECT subject_id, min(ts) AS first_minute, max(ts) AS last_minute, count(*) AS minute_count, min(warmth) AS min_temp
FROM (SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY ts) AS run FROM marked WHERE is_off)
GROUP BY subject_id, run
HAVING minute_count >= 3
