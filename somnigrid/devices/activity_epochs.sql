-- uses: epoch_levels
SELECT * EXCLUDE (first_stamp) FROM epoch_levels
