-- uses: training_set
SELECT folder, subject_id, count(*) AS second_count, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(list_count(rates))::BIGINT AS hr_count, coalesce(sum(list_sum(rates)), 0) AS hr_sum
FROM (SELECT folder, subject_id, ts, list_value(*COLUMNS('^hr_')) AS rates FROM training_set)
GROUP BY ALL
