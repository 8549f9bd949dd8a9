WITH compounded AS (
    SELECT book_id, ts, year(ts)::INT AS calendar_year, strategy_returns AS r,
           product(1 + strategy_returns) OVER (PARTITION BY book_id, year(ts) ORDER BY ts) AS e
    FROM evaluate_positions
)
SELECT book_id, calendar_year, count(*) AS n_days, arg_max(e, ts) - 1 AS total_return,
       CASE WHEN arg_max(e, ts) >= 0 THEN arg_max(e, ts) ** (252 / count(*)) - 1 END AS ann_return,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(r) = max(r) THEN 0
            ELSE sqrt(252) * (avg(r) - 0.04 / 252) / stddev_samp(r) END AS sharpe,
       stddev_samp(r) * sqrt(252) AS ann_volatility,
       min((e - peak) / nullif(peak, 0)) AS max_drawdown,
       ann_return / nullif(abs(max_drawdown), 0) AS calmar,
       count(*) FILTER (r > 0) / nullif(count(*) FILTER (r <> 0), 0) AS win_rate
FROM (SELECT *, max(e) OVER (PARTITION BY book_id, calendar_year ORDER BY ts) AS peak FROM compounded)
GROUP BY book_id, calendar_year
