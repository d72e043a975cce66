-- uses: agreed_stages, second_grid
SELECT subject_id, epoch_ts, stage, count(*) AS second_count,
       median(COLUMNS(lambda name: name NOT IN ('subject_id', 'epoch_ts', 'stage', 'ts', 'time_of_day')))
FROM (SELECT *, time_bucket(INTERVAL 30 SECONDS, ts) AS epoch_ts FROM second_grid)
JOIN agreed_stages USING (subject_id, epoch_ts)
GROUP BY 1, 2, 3
