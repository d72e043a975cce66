-- The whole grid per subject, and whether a late file made a second run necessary.
-- uses: second_grid, record_times
WITH late AS (
    SELECT source_file FROM export_files
    QUALIFY modified_at > min(modified_at) OVER (PARTITION BY split_part(source_file, '/', 1)) + INTERVAL 7 DAY
), touched AS (
    SELECT subject_id FROM record_times SEMI JOIN late USING (source_file)
)
SELECT subject_id, if(subject_id IN (FROM touched), 2, 1) AS run_no, count(*) AS second_count,
       min(ts) AS first_ts, max(ts) AS last_ts,
       sum(list_count(rates))::BIGINT AS hr_count, coalesce(sum(list_sum(rates)), 0) AS hr_sum
FROM (SELECT subject_id, ts, list_value(*COLUMNS('^hr_')) AS rates FROM second_grid)
GROUP BY subject_id
