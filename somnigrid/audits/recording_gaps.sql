-- uses: heart_rate_seconds
SELECT *, date_diff('second', last_before, first_after) AS gap_seconds, gap_seconds > 6 * 3600 AS between_visits
FROM (
    SELECT subject_id, source, lag(ts) OVER (PARTITION BY subject_id, source ORDER BY ts) AS last_before,
           ts AS first_after
    FROM heart_rate_seconds
)
WHERE gap_seconds > 120
