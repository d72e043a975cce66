-- uses: wristband_stamps
WITH steps AS (
    SELECT subject_id, source_file, channel, count(*) AS n,
           date_diff('microsecond', lag(ts) OVER (PARTITION BY subject_id, source_file, channel ORDER BY ts), ts)
               AS step
    FROM wristband_stamps
    GROUP BY subject_id, source_file, channel, ts
)
SELECT subject_id, source_file, channel, sum(n)::BIGINT AS row_count, count(*) AS stamp_count,
       median(step / 1e6) AS median_step_s, max(step / 1e6) AS max_step_s, 1 / median(step / 1e6) AS rate_hz
FROM steps
GROUP BY ALL
