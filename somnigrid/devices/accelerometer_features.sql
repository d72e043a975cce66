-- uses: labelled_samples
SELECT * EXCLUDE (ts_machine) FROM labelled_samples
