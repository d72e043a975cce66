-- The ECG's rate in each second, else the chest strap's.
-- uses: heart_rate_seconds
SELECT subject_id, ts, arg_min(bpm, source) AS reference_bpm
FROM heart_rate_seconds
WHERE source IN ('biosignalsplux', 'polarh10')
GROUP BY ALL
