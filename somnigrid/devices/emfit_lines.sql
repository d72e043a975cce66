-- Every data line of the bed sensor, with all its fields as numbers, and its time, null if unreadable.
-- uses: file_lines
WITH parsed AS (
    SELECT subject_id, source_file, header, [
        CASE WHEN isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END FOR cell IN cells
    ] AS numbers
    FROM (
        SELECT subject_id, source_file, lines[1] AS header, unnest(lines[2:]) AS cells
        FROM file_lines WHERE table_name = 'emfit_files'
    )
)
SELECT *, numbers[list_position(header, 'timestamp_from_machine')] AS clock,
       CASE WHEN clock >= 0 AND clock < 4102444800 THEN try(make_timestamp(
           floor(clock)::BIGINT * 1000000 + round_even((clock - floor(clock)) * 1e6, 0)::BIGINT
       )) END AS ts,
       numbers[list_position(header, 'HR')] AS hr_emfitqs,
       numbers[list_position(header, 'RR')] AS rr_emfitqs,
       numbers[list_position(header, 'act')] AS act_emfitqs
FROM parsed
