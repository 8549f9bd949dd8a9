SELECT plan_id, symbol, count(*) FILTER (regime_label = 'Bear') AS n_bear_days,
       count(*) FILTER (plain <> exited) AS n_changed,
       0.001 * coalesce(sum(plain_trade), 0) AS cost_without_exit,
       0.001 * coalesce(sum(exited_trade), 0) AS cost_with_exit
FROM (
    SELECT *, abs(plain - lag(plain) OVER w) AS plain_trade, abs(exited - lag(exited) OVER w) AS exited_trade
    FROM (SELECT *, greatest(size, 0) AS plain, if(regime_label = 'Bear', 0, plain) AS exited FROM plan_positions)
    WINDOW w AS (PARTITION BY plan_id, symbol ORDER BY ts)
)
GROUP BY ALL
