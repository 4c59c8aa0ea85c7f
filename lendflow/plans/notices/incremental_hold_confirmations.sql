WITH confirmations AS {{hold_confirmations}},
runs AS (
    SELECT n::INT AS run, TIMESTAMPTZ '2014-06-28 00:00:00+00' + to_hours(24 * n) AS polled_gmt
    FROM range(4) t(n)
),
marks AS (
    SELECT run, polled_gmt,
           greatest(
               TIMESTAMPTZ '2014-06-28 00:00:00+00',
               (SELECT max(placed_gmt) FROM confirmations
                WHERE recorded_gmt < polled_gmt AND run > 0)
           ) AS mark
    FROM runs
)
SELECT DISTINCT this.run, bib_num, placed_gmt, email, title, this.mark AS mark_after
FROM marks this
JOIN marks previous ON previous.run = this.run - 1
JOIN confirmations ON recorded_gmt < this.polled_gmt AND placed_gmt > previous.mark
