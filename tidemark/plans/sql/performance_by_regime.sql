SELECT symbol, if(label IN ('Bear', 'Sideways', 'Bull'), label, 'Other') AS regime_group, count(*) AS n_days,
       count(*) FILTER (held <> 0) AS n_invested, sum(return_1d) AS market_return,
       sum(held * return_1d) AS gross_return, sum(paid) AS costs_paid, sum(strategy_returns) AS net_return
FROM (
    SELECT b.*, lag(regime_label) OVER w AS label, lag(position) OVER w AS held, lag(trade_cost) OVER w AS paid
    FROM backtest_signals b JOIN current_signals USING (symbol, ts)
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
WHERE held IS NOT NULL AND return_1d IS NOT NULL
GROUP BY ALL
