-- uses: watch_seconds
SELECT *, median(bpm) OVER around AS local_median, count(*) OVER around AS neighbour_count
FROM watch_seconds
WINDOW around AS (
    PARTITION BY subject_id, source ORDER BY ts
    RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND INTERVAL 60 SECOND FOLLOWING
)
QUALIFY neighbour_count >= 5 AND abs(bpm - local_median) > 25
