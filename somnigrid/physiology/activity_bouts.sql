-- uses: fitbit_table
WITH active AS (
    SELECT *, date_trunc('minute', ts) AS minute_ts,
           max(pa_lvl_fitbit_encoded) OVER (PARTITION BY subject_id, date_trunc('minute', ts)) AS minute_level
    FROM fitbit_table
    QUALIFY minute_level >= 3
), bouts AS (
    SELECT *, minute_ts - to_minutes(dense_rank() OVER (PARTITION BY subject_id ORDER BY minute_ts)) AS bout FROM active
)
SELECT subject_id, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute,
       count(DISTINCT minute_ts) AS minute_count,
       count(DISTINCT minute_ts) FILTER (minute_level = 4) AS very_active_minutes,
       avg(hr_fitbit) FILTER (hr_fitbit BETWEEN 40 AND 200) AS mean_bpm
FROM bouts
GROUP BY subject_id, bout
HAVING minute_count >= 5
