-- uses: heart_rate_seconds
SELECT subject_id, source, ts, bpm FROM heart_rate_seconds WHERE source IN ('ticwatch', 'fitbit', 'applewatch')
