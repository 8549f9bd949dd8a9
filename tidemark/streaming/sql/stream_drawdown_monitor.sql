SELECT book_id, count(*) AS n_days, max(ts) AS last_ts, arg_max(equity_curve, ts) AS equity, max(equity_curve) AS peak,
       (equity - peak) / peak AS drawdown, min(drawdown_pct) / 100 AS max_drawdown
FROM performance_series
GROUP BY book_id
