-- uses: phase_bounds, fitbit_table
SELECT bounds.subject_id, phase, lo, hi, count(hr_fitbit) AS reading_count, avg(hr_fitbit) AS mean_bpm
FROM phase_bounds AS bounds
LEFT JOIN (FROM fitbit_table WHERE hr_fitbit BETWEEN 40 AND 200) AS tracker
    ON tracker.subject_id = bounds.subject_id AND ts > lo AND ts < hi
WHERE phase <> 'activity'
GROUP BY ALL
