SELECT *, 10000 * product(1 + strategy_returns) OVER so_far AS equity_curve,
       10000 * product(1 + coalesce(return_1d, 0)) OVER so_far AS buy_hold_curve
FROM (
    SELECT symbol, ts, position, trade_cost, return_1d,
           coalesce(lag(position) OVER w * return_1d - lag(trade_cost) OVER w, 0) AS strategy_returns
    FROM generate_positions LEFT JOIN daily_returns USING (symbol, ts)
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
WINDOW so_far AS (PARTITION BY symbol ORDER BY ts)
