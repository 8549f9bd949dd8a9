WITH days AS (
    SELECT book_id, ts, drawdown_pct / 100 AS fall, lead(ts) OVER w AS next_ts,
           count(*) FILTER (drawdown_pct / 100 >= -1e-9) OVER w AS spell
    FROM performance_series
    WINDOW w AS (PARTITION BY book_id ORDER BY ts)
)
SELECT book_id, min(ts) AS start_ts, min(ts) FILTER (fall <= deepest + 1e-9) AS trough_ts,
       arg_max_null(next_ts, ts) AS recovered_ts, count(*) AS n_days, min(fall) AS depth
FROM (SELECT *, min(fall) OVER (PARTITION BY book_id, spell) AS deepest FROM days WHERE fall < -1e-9)
GROUP BY book_id, spell
