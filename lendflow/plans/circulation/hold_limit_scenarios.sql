SELECT candidate::INT AS hold_limit,
       count(n_holds) AS patrons,
       coalesce(sum(n_holds - candidate), 0)::BIGINT AS holds_over,
       100 * count(n_holds) / (SELECT nullif(count(*), 0) FROM {{holders}}) AS pct_of_holders,
       avg(wait_time) AS avg_wait_days
FROM range(1, 51) t(candidate)
LEFT JOIN {{holders}} ON n_holds >= candidate
GROUP BY candidate
