-- Each subject's phase bounds, taken from the grid.
-- uses: second_grid
WITH anchors AS (
    SELECT subject_id, min(ts) FILTER (ax_empatica IS NOT NULL) AS t0,
           min(ts) FILTER (hr_polarh10 IS NOT NULL) AS strap_first,
           max(ts) FILTER (hr_polarh10 IS NOT NULL) AS strap_last
    FROM second_grid
    GROUP BY ALL
)
SELECT subject_id, 'resting' AS phase, t0 AS lo, t0 + INTERVAL 30 MINUTE AS hi FROM anchors
UNION ALL SELECT subject_id, 'sleeping', t0 + INTERVAL 35 MINUTE, t0 + INTERVAL 125 MINUTE FROM anchors
UNION ALL SELECT subject_id, 'activity', strap_first, strap_last FROM anchors
