-- Every Apple Watch row with its time, null if unreadable.
SELECT subject_id, source_file,
       CASE WHEN regexp_full_match(date_text, '(19[7-9]\d|20\d\d)-\d\d?-\d\d?')
             AND regexp_full_match(time_text, '\d\d?:\d\d?:\d\d?')
            THEN try_strptime(date_text || '_' || time_text, '%Y-%m-%d_%H:%M:%S') END AS ts,
       CASE WHEN isfinite(hr) THEN hr END AS hr_applewatch
FROM applewatch_rows
