-- uses: minute_medians
SELECT a.source AS source_a, b.source AS source_b, count(*) AS minute_count, avg(a.bpm - b.bpm) AS mean_difference,
       CASE WHEN min(a.bpm) < max(a.bpm) AND min(b.bpm) < max(b.bpm) THEN corr(a.bpm, b.bpm) END AS correlation,
       2 * covar_pop(a.bpm, b.bpm) / nullif(var_pop(a.bpm) + var_pop(b.bpm) + avg(a.bpm - b.bpm) ** 2, 0) AS concordance
FROM minute_medians AS a JOIN minute_medians AS b USING (subject_id, minute_ts)
WHERE a.source < b.source
GROUP BY ALL
