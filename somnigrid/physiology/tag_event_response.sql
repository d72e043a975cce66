-- uses: channel_samples
WITH presses AS (
    SELECT DISTINCT subject_id, ts AS tag_ts, unnest(['Gsr', 'Hr', 'Tmp']) AS channel
    FROM channel_samples WHERE channel_samples.channel = 'Tag' AND ts IS NOT NULL
), samples AS (
    SELECT * FROM channel_samples WHERE channel <> 'Hr' OR reading BETWEEN 40 AND 200
), paired AS (
    SELECT subject_id, tag_ts, channel,
           CASE WHEN ts >= tag_ts - INTERVAL 120 SECOND AND ts < tag_ts THEN reading END AS earlier,
           CASE WHEN ts >= tag_ts AND ts < tag_ts + INTERVAL 120 SECOND THEN reading END AS later
    FROM presses LEFT JOIN samples USING (subject_id, channel)
)
SELECT subject_id, tag_ts, channel, count(earlier) AS before_count, avg(earlier) AS before_mean,
       count(later) AS after_count, avg(later) AS after_mean
FROM paired
GROUP BY ALL
