-- uses: sleep_wake_minutes, phase_bounds, emfit_table
WITH scored AS (
    SELECT subject_id, minute_ts, asleep, lo,
           lag(asleep) OVER (PARTITION BY subject_id ORDER BY minute_ts) AS was_asleep
    FROM sleep_wake_minutes JOIN phase_bounds USING (subject_id)
    WHERE phase = 'sleeping' AND minute_ts > lo AND minute_ts < hi
), nights AS (
    SELECT subject_id, count(*) AS scored_minutes, count(*) FILTER (asleep) AS sleep_minutes,
           avg(asleep::INT) AS efficiency,
           min(date_diff('second', lo, minute_ts)) FILTER (asleep) AS latency_s,
           count(*) FILTER (was_asleep AND NOT asleep) AS awakenings
    FROM scored
    GROUP BY ALL
), vitals AS (
    SELECT subject_id, avg(hr_emfitqs) FILTER (hr_emfitqs BETWEEN 40 AND 200) AS sleep_hr, avg(rr_emfitqs) AS sleep_rr
    FROM scored JOIN emfit_table USING (subject_id)
    WHERE asleep AND date_trunc('minute', ts) = minute_ts
    GROUP BY ALL
)
SELECT * FROM nights LEFT JOIN vitals USING (subject_id)
