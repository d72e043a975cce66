-- uses: heart_rate_seconds, phase_bounds
WITH expected AS (
    SELECT *, unnest([
        'empatica', 'ibi_empatica', 'emfitqs', 'polarh10', 'ticwatch', 'fitbit', 'applewatch', 'biosignalsplux'
    ]) AS source
    FROM phase_bounds
), covered AS (
    SELECT subject_id, phase, source,
           greatest(date_diff('second', lag(ts, 1, lo) OVER along, ts),
               date_diff('second', ts, lead(ts, 1, hi) OVER along))
               - 1 AS gap
    FROM heart_rate_seconds JOIN phase_bounds USING (subject_id)
    WHERE ts > lo AND ts < hi
    WINDOW along AS (PARTITION BY subject_id, phase, source ORDER BY ts)
)
SELECT subject_id, phase, source, inner_seconds, count(gap) AS covered_seconds,
       count(gap) / nullif(inner_seconds, 0) AS coverage, coalesce(max(gap), inner_seconds) AS longest_gap_s
FROM expected LEFT JOIN covered USING (subject_id, phase, source)
GROUP BY subject_id, phase, source, inner_seconds
