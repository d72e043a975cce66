-- uses: heart_rate_seconds, phase_bounds
WITH figures AS (
    SELECT subject_id, phase, source, count(*) AS second_count, avg(bpm) AS mean_bpm, median(bpm) AS median_bpm,
           min(bpm) AS min_bpm, max(bpm) AS max_bpm
    FROM heart_rate_seconds JOIN phase_bounds USING (subject_id)
    WHERE ts > lo AND ts < hi
    GROUP BY ALL
)
SELECT *, mean_bpm / max(mean_bpm) FILTER (phase = 'resting') OVER (PARTITION BY subject_id, source) AS ratio_to_rest
FROM figures
