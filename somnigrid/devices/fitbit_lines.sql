-- Every tracker row with its time, null if unreadable.
SELECT subject_id, source_file,
       CASE WHEN regexp_full_match(ts_text, '(19[7-9]\d|20\d\d)-\d\d?-\d\d?_\d\d?:\d\d?:\d\d?')
            THEN try_strptime(ts_text, '%Y-%m-%d_%H:%M:%S') END AS ts,
       CASE WHEN isfinite(COLUMNS('.*_fitbit')) THEN COLUMNS('.*_fitbit') END
FROM fitbit_rows
