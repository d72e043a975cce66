-- Every ECG row with its time, null if unreadable.
SELECT subject_id, source_file,
       CASE WHEN regexp_full_match(split_part(ts_text, '.', 1), '(19[7-9]\d|20\d\d)-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime(split_part(ts_text, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts,
       CASE WHEN isfinite(hr_biosignalsplux) THEN hr_biosignalsplux END AS hr_biosignalsplux
FROM ecg_rows
