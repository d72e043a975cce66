-- The live feed's rows that have a readable time.
SELECT subject_id, channel, arrived_at, CASE WHEN isfinite(reading) THEN reading END AS reading,
       CASE WHEN ts_machine >= 0 AND ts_machine < 4102444800 THEN try(make_timestamp(
           floor(ts_machine)::BIGINT * 1000000 + round_even((ts_machine - floor(ts_machine)) * 1e6, 0)::BIGINT
       )) END AS ts
FROM empatica_feed
WHERE ts IS NOT NULL
