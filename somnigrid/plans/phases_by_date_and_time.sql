-- uses: second_grid, grid_bounds
SELECT phase, second_grid.* FROM second_grid JOIN grid_bounds USING (subject_id) WHERE ts > lo AND ts < hi
