-- uses: minute_movement
WITH contributions AS (
    SELECT subject_id, minute_ts - to_minutes(unnest([-4, -3, -2, -1, 0, 1, 2])) AS minute_ts,
           unnest([106, 54, 58, 76, 230, 74, 67]) AS weight, movement AS nearby
    FROM minute_movement
)
SELECT subject_id, minute_ts, movement, sum(weight * nearby) / sum(weight) AS score, score < 0.01 AS asleep
FROM minute_movement JOIN contributions USING (subject_id, minute_ts)
GROUP BY subject_id, minute_ts, movement
