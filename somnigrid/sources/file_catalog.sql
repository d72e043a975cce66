-- What every listed file feeds.
WITH parts AS (
    SELECT file_id, source_file, nullif(regexp_extract(source_file, '^Subject[0-9]+'), '') AS subject_id,
           split_part(source_file, '/', 2) AS directory, split_part(source_file, '/', 3) AS name,
           [c FOR c IN ['Acc', 'Batt', 'Bvp', 'Gsr', 'Hr', 'Ibi', 'Tag', 'Tmp'] IF contains(name, c)] AS named
    FROM export_files
), sorted AS (
    SELECT *, CASE
        WHEN subject_id IS NULL OR len(string_split(source_file, '/')) <> 3 THEN 'ignored'
        WHEN prefix(name, 'subject') AND (
            (directory = 'Empatica' AND len(named) > 0) OR directory = 'EmfitQS'
            OR (suffix(name, '.csv')
                AND (directory IN ('Ticwatch', 'PolarH10', 'Fitbit') OR prefix(directory, 'Apple')))
        ) THEN 'raw'
        WHEN directory <> 'All_Device_Preprocess' OR NOT suffix(name, '.csv') THEN 'ignored'
        WHEN suffix(name, '_raw.csv') OR suffix(name, '_biosppy.csv') THEN 'excluded'
        ELSE 'external' END AS kind
    FROM parts
)
SELECT file_id, source_file, subject_id, kind,
       CASE WHEN kind = 'raw' THEN if(prefix(directory, 'Apple'), 'applewatch', lower(directory))
            WHEN kind <> 'ignored' THEN [
                d FOR d IN ['applewatch', 'fitbit', 'emfitqs', 'ticwatch', 'polarh10', 'empatica', 'biosignalsplux']
                IF contains(source_file, d)
            ][1] END AS device,
       CASE WHEN kind = 'raw' AND directory = 'Empatica' THEN array_to_string(named, ',') END AS channels
FROM sorted
