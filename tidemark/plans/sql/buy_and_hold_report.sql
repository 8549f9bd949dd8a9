WITH compounded AS (
    SELECT symbol, ts, return_1d AS r, product(1 + return_1d) OVER (PARTITION BY symbol ORDER BY ts) AS e
    FROM daily_returns WHERE return_1d IS NOT NULL
)
SELECT symbol, count(*) AS n_days, arg_max(e, ts) - 1 AS total_return,
       CASE WHEN arg_max(e, ts) >= 0 THEN arg_max(e, ts) ** (252 / count(*)) - 1 END AS ann_return,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(r) = max(r) THEN 0
            ELSE sqrt(252) * (avg(r) - 0.04 / 252) / stddev_samp(r) END AS sharpe,
       min((e - peak) / nullif(peak, 0)) AS max_drawdown
FROM (SELECT *, max(e) OVER (PARTITION BY symbol ORDER BY ts) AS peak FROM compounded)
GROUP BY symbol
