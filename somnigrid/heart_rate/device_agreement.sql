-- uses: reference_pairs, phase_bounds
SELECT source, phase, count(*) AS pair_count, count(DISTINCT subject_id) AS subject_count,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(error) - 1.96 * stddev_samp(error) AS lower_limit, avg(error) + 1.96 * stddev_samp(error) AS upper_limit
FROM reference_pairs JOIN phase_bounds USING (subject_id)
WHERE ts > lo AND ts < hi
GROUP BY ALL
