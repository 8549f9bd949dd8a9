SELECT *, 100 * (equity_curve / max(equity_curve) OVER (PARTITION BY book_id ORDER BY ts) - 1) AS drawdown_pct,
       CASE WHEN count(*) OVER w = 63 AND min(strategy_returns) OVER w < max(strategy_returns) OVER w
            THEN avg(strategy_returns) OVER w / stddev_samp(strategy_returns) OVER w * sqrt(252) END AS rolling_sharpe
FROM evaluate_positions
WINDOW w AS (PARTITION BY book_id ORDER BY ts ROWS 62 PRECEDING)
