-- uses: training_manifest
WITH subjects AS (
    SELECT subject_id, coalesce(list(folder) FILTER (second_count >= 60), []) AS filled,
           sum(second_count)::BIGINT AS released_rows, sum(hr_sum) AS hr_sum
    FROM training_manifest GROUP BY subject_id
), judged AS (
    SELECT *, [name FOR name IN ['Resting', 'Sleeping', 'Intensity'] IF NOT list_contains(filled, name)] AS lacking
    FROM subjects
)
SELECT subject_id, coalesce(array_to_string(lacking, ','), '') AS lacking_folders, released_rows,
       IF(len(lacking) = 0, released_rows, 0) AS retained_rows, IF(len(lacking) = 0, hr_sum, 0) AS retained_hr_sum
FROM judged
