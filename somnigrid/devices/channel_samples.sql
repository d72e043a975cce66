-- Every row of the other wristband channels with its time, null if unreadable.
SELECT subject_id, source_file, channel, ts_machine,
       CASE WHEN ts_machine >= 0 AND ts_machine < 4102444800 THEN try(make_timestamp(
           floor(ts_machine)::BIGINT * 1000000 + round_even((ts_machine - floor(ts_machine)) * 1e6, 0)::BIGINT
       )) END AS ts,
       CASE WHEN isfinite(reading) THEN reading END AS reading
FROM empatica_channels
