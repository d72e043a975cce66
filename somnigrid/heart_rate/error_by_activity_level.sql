-- uses: reference_pairs, fitbit_table
WITH levels AS (
    SELECT subject_id, ts, max(pa_lvl_fitbit_encoded) AS code
    FROM fitbit_table WHERE pa_lvl_fitbit_encoded IS NOT NULL GROUP BY ALL
)
SELECT source, CASE WHEN levels.ts >= pairs.ts - INTERVAL 60 SECOND THEN code ELSE 0 END AS level_code,
       count(*) AS pair_count, avg(error) AS bias, avg(abs(error)) AS mae, 100 * avg(abs(error) / reference_bpm) AS mape
FROM reference_pairs AS pairs ASOF LEFT JOIN levels ON pairs.subject_id = levels.subject_id AND pairs.ts >= levels.ts
GROUP BY ALL
