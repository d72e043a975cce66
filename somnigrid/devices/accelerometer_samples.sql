-- Every accelerometer row with its time, null if unreadable, and its axes in g.
SELECT *, sqrt(ax * ax + ay * ay + az * az) AS vectora
FROM (
    SELECT subject_id, source_file, ts_machine, ts_empt,
           CASE WHEN ts_machine >= 0 AND ts_machine < 4102444800 THEN try(make_timestamp(
               floor(ts_machine)::BIGINT * 1000000 + round_even((ts_machine - floor(ts_machine)) * 1e6, 0)::BIGINT
           )) END AS ts,
           CASE WHEN isfinite(ax) THEN ax / 128 END AS ax,
           CASE WHEN isfinite(ay) THEN ay / 128 END AS ay,
           CASE WHEN isfinite(az) THEN az / 128 END AS az
    FROM empatica_acc
)
