WITH loans AS (
    SELECT item_record_id, patron_record_id, checkout_gmt AS lent,
           coalesce(returned_gmt, 'infinity') AS back,
           max(coalesce(returned_gmt, 'infinity')) OVER (
               PARTITION BY item_record_id ORDER BY checkout_gmt
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS already_out_until
    FROM (SELECT DISTINCT * FROM loan_history UNION ALL BY NAME FROM checkout)
    WHERE checkout_gmt < coalesce(returned_gmt, 'infinity')
), months AS (
    SELECT make_date(2014, n, 1) AS month, month::TIMESTAMPTZ AS since,
           since + INTERVAL 1 MONTH AS until
    FROM range(1, 7) AS numbers(n)
)
SELECT month, location_code,
       count(DISTINCT item.id) AS total_items,
       count(*) FILTER (lent >= since AND lent < until) AS n_lent,
       count(*) FILTER (back >= since AND back < until) AS n_returned,
       count(DISTINCT patron_record_id) FILTER (lent >= since AND lent < until) AS n_borrowers,
       count(*) FILTER (lent < until AND back >= until) AS open_at_end,
       100 * coalesce(sum(greatest(
           epoch_us(least(back, until))
               - epoch_us(least(greatest(lent, since, already_out_until), until)), 0
       )) FILTER (lent IS NOT NULL), 0)
           / (total_items * (epoch_us(until) - epoch_us(since))) AS pct_time_out
FROM months, item_record item LEFT JOIN loans ON item.id = item_record_id
GROUP BY month, since, until, location_code
