-- uses: fitbit_lines
WITH coded AS (
    SELECT *, [sedentary_fitbit, lightlyactive_fitbit, fairlyactive_fitbit, veryactive_fitbit] AS flags,
           CASE WHEN list_max(flags) IS NOT NULL THEN list_position(flags, list_max(flags)) END AS code
    FROM fitbit_lines
    WHERE ts IS NOT NULL
)
SELECT * EXCLUDE (source_file, flags, code),
       ['Sedentary_fitbit', 'LightlyActive_fitbit', 'FairlyActive_fitbit', 'VeryActive_fitbit'][code] AS pa_lvl_fitbit,
       code AS pa_lvl_fitbit_encoded
FROM coded
