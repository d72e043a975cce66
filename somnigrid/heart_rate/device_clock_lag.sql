-- uses: watch_seconds, reference_seconds
WITH shifted AS (
    SELECT subject_id, source, bpm, lag_s::INT AS lag_s, ts - to_seconds(lag_s) AS ts
    FROM (SELECT *, unnest(generate_series(-30, 30)) AS lag_s FROM watch_seconds)
), scores AS (
    SELECT subject_id, source, lag_s, count(*) AS pair_count, avg(abs(bpm - reference_bpm)) AS mae
    FROM shifted JOIN reference_seconds USING (subject_id, ts)
    GROUP BY ALL
    HAVING pair_count >= 30
)
SELECT *, max(mae) FILTER (lag_s = 0) OVER (PARTITION BY subject_id, source) AS mae_at_zero
FROM scores
QUALIFY row_number() OVER (PARTITION BY subject_id, source ORDER BY round(mae, 9), abs(lag_s), lag_s) = 1
