-- uses: file_catalog
WITH expected AS (
    SELECT subject_id, unnest([
        'Acc', 'Batt', 'Bvp', 'Gsr', 'Hr', 'Ibi', 'Tag', 'Tmp', 'emfitqs', 'ticwatch', 'polarh10', 'fitbit',
        'applewatch'
    ]) AS export_name
    FROM (SELECT DISTINCT subject_id FROM file_catalog WHERE subject_id IS NOT NULL)
), delivered AS (
    SELECT subject_id, unnest(string_split(coalesce(channels, device), ',')) AS export_name, size_bytes
    FROM file_catalog JOIN export_files USING (file_id)
    WHERE kind = 'raw'
)
SELECT subject_id, export_name, count(size_bytes) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       total_bytes = 0 AS is_missing
FROM expected LEFT JOIN delivered USING (subject_id, export_name)
GROUP BY subject_id, export_name
