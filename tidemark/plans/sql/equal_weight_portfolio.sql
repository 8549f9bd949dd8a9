WITH days AS (
    SELECT ts, count(*) AS n_symbols, avg(position) AS mean_position, avg(strategy_returns) AS portfolio_return,
           avg(return_1d) AS benchmark_return
    FROM backtest_signals WHERE return_1d IS NOT NULL GROUP BY ts
), curves AS (
    SELECT *, 10000 * product(1 + portfolio_return) OVER (ORDER BY ts) AS equity_curve,
           10000 * product(1 + benchmark_return) OVER (ORDER BY ts) AS benchmark_curve
    FROM days
)
SELECT *, equity_curve / nullif(max(equity_curve) OVER (ORDER BY ts), 0) - 1 AS drawdown FROM curves
