-- uses: agreed_stages, sleep_wake_minutes
WITH verdicts AS (
    SELECT lab.subject_id, stage <> 'wake' AS scored, asleep
    FROM agreed_stages lab JOIN sleep_wake_minutes wrist
    ON lab.subject_id = wrist.subject_id AND date_trunc('minute', epoch_ts) = minute_ts
), outcomes AS (
    SELECT subject_id, count(*) FILTER (scored AND asleep) AS true_sleep,
           count(*) FILTER (NOT scored AND NOT asleep) AS true_wake,
           count(*) FILTER (NOT scored AND asleep) AS false_sleep,
           count(*) FILTER (scored AND NOT asleep) AS false_wake,
           avg((scored = asleep)::INT) AS observed,
           avg(scored::INT) * avg(asleep::INT) + (1 - avg(scored::INT)) * (1 - avg(asleep::INT)) AS expected
    FROM verdicts GROUP BY ROLLUP (subject_id) HAVING count(*) > 0
)
SELECT CASE WHEN subject_id IS NULL THEN 'cohort' ELSE 'subject' END AS scope, coalesce(subject_id, '') AS subject_id,
       true_sleep, true_wake, false_sleep, false_wake, true_sleep / nullif(true_sleep + false_wake, 0) AS sensitivity,
       true_wake / nullif(true_wake + false_sleep, 0) AS specificity,
       (observed - expected) / nullif(1 - expected, 0) AS kappa
FROM outcomes
