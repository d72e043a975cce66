-- uses: heart_rate_seconds, reference_seconds
SELECT subject_id, source, ts, bpm, reference_bpm, bpm - reference_bpm AS error
FROM heart_rate_seconds JOIN reference_seconds USING (subject_id, ts)
WHERE source NOT IN ('biosignalsplux', 'polarh10')
