-- uses: heart_rate_readings
WITH on_site AS (
    SELECT subject_id, source, bpm, date_trunc('second', timezone('Europe/Berlin', timezone('UTC', ts))) AS ts
    FROM heart_rate_readings
    WHERE source IN ('empatica', 'emfitqs', 'ticwatch') AND bpm BETWEEN 40 AND 200
)
SELECT subject_id, ts, (hour(ts) * 3600 + minute(ts) * 60 + second(ts))::INT AS time_of_day,
       median(bpm) FILTER (source = 'empatica') AS hr_empatica,
       median(bpm) FILTER (source = 'emfitqs') AS hr_emfitqs,
       median(bpm) FILTER (source = 'ticwatch') AS hr_ticwatch
FROM on_site
GROUP BY subject_id, ts
