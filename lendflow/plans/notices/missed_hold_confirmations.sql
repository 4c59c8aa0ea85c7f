WITH taken AS (
    SELECT *, floor(epoch(recorded_gmt) / 3600) AS poll
    FROM hold_request
    WHERE is_ill = false AND placed_gmt IS NOT NULL
)
SELECT id AS hold_id, placed_gmt, recorded_gmt,
       max(placed_gmt) OVER (ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS mark_gmt
FROM taken
QUALIFY placed_gmt <= mark_gmt
