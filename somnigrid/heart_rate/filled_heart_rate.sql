-- uses: heart_rate_seconds
WITH observed AS (
    SELECT subject_id, ts, bpm, date_diff('second', ts, lead(ts) OVER along) AS gap, lead(bpm) OVER along AS next_bpm
    FROM heart_rate_seconds
    WHERE source = 'fitbit'
    WINDOW along AS (PARTITION BY subject_id ORDER BY ts)
)
SELECT subject_id, ts, bpm, false AS is_filled FROM observed
UNION ALL
SELECT subject_id, ts + to_seconds(step), bpm + (next_bpm - bpm) * step / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM observed WHERE gap <= 20)
