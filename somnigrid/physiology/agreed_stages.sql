-- The 30-second epochs in which all of the lab's scores give one stage.
SELECT subject_id, time_bucket(INTERVAL 30 SECONDS, epoch_ts) AS epoch_ts, min(stage) AS stage
FROM sleep_scores
WHERE stage IN ('wake', 'light', 'deep', 'rem') AND year(epoch_ts) BETWEEN 1970 AND 2099
GROUP BY 1, 2
HAVING count(DISTINCT stage) = 1
