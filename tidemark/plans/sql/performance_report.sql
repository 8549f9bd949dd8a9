WITH sides AS (
    SELECT symbol, ts, 'strategy' AS side, strategy_returns AS r, equity_curve AS e FROM backtest_signals
    UNION ALL
    SELECT symbol, ts, 'held', return_1d, buy_hold_curve FROM backtest_signals
), figures AS (
    SELECT symbol, side, arg_max(e, ts) / 10000 - 1 AS total,
           CASE WHEN count(r) = 0 THEN 0
                WHEN product(1 + r) >= 0 THEN product(1 + r) ** (252 / count(r)) - 1 END AS annual,
           CASE WHEN count(r) > 1 THEN if(min(r) = max(r), 0, stddev_samp(r)) END AS s,
           if(s = 0, 0, sqrt(252) * (avg(r) - 0.04 / 252) / s) AS ratio,
           min((e - peak) / nullif(peak, 0)) AS worst,
           count(*) FILTER (r > 0) / nullif(count(*) FILTER (r <> 0), 0) AS wins
    FROM (SELECT *, max(e) OVER (PARTITION BY symbol, side ORDER BY ts) AS peak FROM sides)
    GROUP BY symbol, side
)
SELECT symbol,
       round_even(100 * a.total, 2) AS total_return_pct, round_even(100 * a.annual, 2) AS ann_return_pct,
       round_even(a.ratio, 3) AS sharpe, round_even(a.annual / nullif(abs(a.worst), 0), 3) AS calmar,
       round_even(100 * a.worst, 2) AS max_drawdown_pct, round_even(100 * a.wins, 2) AS win_rate_pct,
       round_even(100 * a.s * sqrt(252), 2) AS ann_volatility_pct,
       round_even(100 * b.total, 2) AS bh_total_return_pct, round_even(100 * b.annual, 2) AS bh_ann_return_pct,
       round_even(b.ratio, 3) AS bh_sharpe, round_even(100 * b.worst, 2) AS bh_max_drawdown_pct
FROM figures a JOIN figures b USING (symbol)
WHERE a.side = 'strategy' AND b.side = 'held'
