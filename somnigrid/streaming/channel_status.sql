-- uses: channel_samples
SELECT subject_id, channel, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable_count,
       max(ts) FILTER (usable) AS last_ts, first(reading ORDER BY ts DESC, reading DESC) FILTER (usable) AS last_reading
FROM (SELECT *, ts IS NOT NULL AND reading IS NOT NULL AS usable FROM channel_samples)
GROUP BY ALL
