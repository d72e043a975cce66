-- uses: file_lines, emfit_lines
WITH in_headers AS (
    SELECT field_name, count(*) AS file_count, count(DISTINCT subject_id) AS subject_count,
           count(DISTINCT list_position(header, field_name)) AS position_count, sum(data_lines)::BIGINT AS line_count
    FROM (
        SELECT subject_id, lines[1] AS header, len(lines) - 1 AS data_lines,
               unnest(list_distinct(lines[1])) AS field_name
        FROM file_lines WHERE table_name = 'emfit_files'
    )
    GROUP BY ALL
), in_lines AS (
    SELECT field_name, numbers[list_position(header, field_name)] AS value
    FROM (SELECT header, numbers, unnest(list_distinct(header)) AS field_name FROM emfit_lines)
)
SELECT in_headers.*, count(value) AS number_count, min(value) AS min_value, max(value) AS max_value
FROM in_headers LEFT JOIN in_lines USING (field_name)
GROUP BY ALL
