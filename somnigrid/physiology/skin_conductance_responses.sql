-- uses: channel_samples
WITH samples AS (
    SELECT subject_id, ts, min(reading) AS reading
    FROM channel_samples WHERE channel = 'Gsr' AND ts IS NOT NULL AND reading IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN reading > lag(reading) OVER along AND ts <= lag(ts) OVER along + INTERVAL 600 MILLISECOND
                   THEN 0 ELSE 1 END AS opens
    FROM samples
    WINDOW along AS (PARTITION BY subject_id ORDER BY ts)
)
SELECT subject_id, min(ts) AS onset_ts, max(ts) AS peak_ts, date_diff('microsecond', min(ts), max(ts)) / 1e6 AS rise_s,
       arg_min(reading, ts) AS onset_level, arg_max(reading, ts) - arg_min(reading, ts) AS amplitude
FROM (SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY ts) AS run FROM marked)
GROUP BY subject_id, run
HAVING round(amplitude, 6) >= 0.05
