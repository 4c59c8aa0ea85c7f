WITH holds AS (
    SELECT placed_gmt, is_ill, pickup_location_code, false AS is_open, outcome,
           nullif(greatest(ready_gmt::DATE - placed_gmt::DATE, -1), -1)::INT AS wait
    FROM hold_history
    UNION ALL
    SELECT placed_gmt, is_ill, pickup_location_code, true, NULL, NULL FROM hold_request
)
SELECT date_trunc('month', placed_gmt)::DATE AS month, pickup_location_code,
       count(*) AS n_placed,
       count(*) FILTER (is_open) AS n_open,
       count(*) FILTER (outcome = 'collected') AS n_collected,
       count(*) FILTER (outcome = 'expired') AS n_expired,
       count(*) FILTER (outcome = 'cancelled') AS n_cancelled,
       n_placed - n_open - n_collected - n_expired - n_cancelled AS n_other,
       list_sort(list(wait))[(50 * count(wait) + 99) // 100] AS p50_wait_days,
       list_sort(list(wait))[(90 * count(wait) + 99) // 100] AS p90_wait_days
FROM holds
WHERE NOT is_ill AND placed_gmt::DATE BETWEEN DATE '2014-01-01' AND DATE '2014-06-30'
GROUP BY month, pickup_location_code
