-- uses: second_grid, grid_bounds
SELECT phase, second_grid.* FROM second_grid JOIN grid_bounds USING (subject_id)
WHERE ts::TIME > lo::TIME AND ts::TIME < hi::TIME
UNION ALL
SELECT 'all_states', * FROM second_grid
