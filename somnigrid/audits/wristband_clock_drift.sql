-- uses: accelerometer_samples
SELECT subject_id, source_file, count(*) AS sample_count, max(x) AS span_s,
       regr_intercept(y, x) AS offset_s, regr_slope(y, x) * 1e6 AS drift_ppm
FROM (
    SELECT subject_id, source_file, ts_machine - ts_empt AS y,
           ts_machine - min(ts_machine) OVER (PARTITION BY subject_id, source_file) AS x
    FROM accelerometer_samples
    WHERE ts IS NOT NULL AND ts_empt >= 0 AND ts_empt < 4102444800
)
GROUP BY ALL
HAVING span_s > 0
