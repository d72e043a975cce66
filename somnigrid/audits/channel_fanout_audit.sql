-- uses: accelerometer_samples, channel_samples
WITH per_channel AS (
    SELECT subject_id, ts_machine, count(*) AS n FROM accelerometer_samples WHERE ts IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT subject_id, ts_machine, count(*) FROM channel_samples
    WHERE ts IS NOT NULL AND channel IN ('Batt', 'Bvp', 'Gsr', 'Hr', 'Ibi', 'Tag', 'Tmp')
    GROUP BY subject_id, ts_machine, channel
), instants AS (
    SELECT subject_id, ts_machine, sum(n) AS n, count(*) AS channels, product(n)::BIGINT AS fanout
    FROM per_channel
    GROUP BY ALL
)
SELECT subject_id, sum(n)::BIGINT AS input_rows, count(*) AS instant_count,
       count(*) FILTER (channels > 1) AS shared_instants, count(*) FILTER (fanout > 1) AS repeated_instants,
       sum(fanout)::BIGINT AS aligned_rows, max(fanout) AS max_fanout
FROM instants
GROUP BY ALL
