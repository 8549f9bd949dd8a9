WITH confirmed AS (
    SELECT symbol, ts, return_1d, regime_factor, unnest([1, 2, 3, 5]) AS confirmation_bars,
           unnest([coalesce(filled_signal, 0), confirmed_2, confirmed_3, confirmed_5]) AS call
    FROM confirm_signals JOIN generate_positions USING (symbol, ts) LEFT JOIN daily_returns USING (symbol, ts)
), held AS (
    SELECT *, if(call < 0 AND NOT allow_short, 0, call * regime_factor) AS position, unnest([0, 10, 20]) AS cost_bp
    FROM (SELECT *, unnest([false, true]) AS allow_short FROM confirmed)
), traded AS (
    SELECT *, (symbol, confirmation_bars, allow_short, cost_bp) AS series,
           coalesce(abs(position - lag(position) OVER (PARTITION BY series ORDER BY ts)), 0) AS trade
    FROM held
), earned AS (
    SELECT *, coalesce(lag(position) OVER w * return_1d - lag(trade) OVER w * cost_bp / 10000, 0) AS r
    FROM traded WINDOW w AS (PARTITION BY series ORDER BY ts)
), compounded AS (
    SELECT *, product(1 + r) OVER (PARTITION BY series ORDER BY ts) AS e FROM earned
)
SELECT symbol, confirmation_bars, allow_short, cost_bp, count(*) FILTER (trade > 0) AS n_trades,
       sum(trade) * cost_bp / 10000 AS total_cost, arg_max(e, ts) - 1 AS total_return,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(r) = max(r) THEN 0
            ELSE sqrt(252) * (avg(r) - 0.04 / 252) / stddev_samp(r) END AS sharpe,
       min((e - peak) / nullif(peak, 0)) AS max_drawdown
FROM (SELECT *, max(e) OVER (PARTITION BY series ORDER BY ts) AS peak FROM compounded)
GROUP BY symbol, confirmation_bars, allow_short, cost_bp
