SELECT book_id, ts, strategy_returns, 10000 * product(1 + strategy_returns) OVER so_far AS equity_curve,
       10000 * product(1 + coalesce(returns, 0)) OVER so_far AS buy_hold_curve
FROM (
    SELECT *, coalesce(lag(position) OVER w * returns - coalesce(lag(trade_cost) OVER w, 0), 0) AS strategy_returns
    FROM current_entries
    WINDOW w AS (PARTITION BY book_id ORDER BY ts)
)
WINDOW so_far AS (PARTITION BY book_id ORDER BY ts)
