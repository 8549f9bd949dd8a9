WITH days AS (
    SELECT r.*, c.plan_id, s.ts, s.regime_label, return_1d, row_number() OVER w AS n,
           last_value(signal IGNORE NULLS) OVER w AS filled
    FROM resolve_run_configs r
    JOIN run_configs c USING (run_id)
    JOIN current_signals s ON s.symbol = r.ticker AND s.ts >= r.start_date AND s.ts < r.end_date
    LEFT JOIN daily_returns d ON d.symbol = s.symbol AND d.ts = s.ts
    WINDOW w AS (PARTITION BY run_id ORDER BY s.ts)
), sized AS (
    SELECT d.*,
           if(count(filled) OVER recent = greatest(confirmation_bars, 1)
              AND min(filled) OVER recent = max(filled) OVER recent, filled, 0)
           * CASE WHEN d.plan_id IN (SELECT plan_id FROM allocation_plans) THEN if(isfinite(fraction), fraction, 0)
                  WHEN d.regime_label = 'Bull' THEN 1 WHEN d.regime_label = 'Sideways' THEN 0.5 ELSE 0 END AS size
    FROM days d LEFT JOIN allocation_plans p ON p.plan_id = d.plan_id AND p.regime_label = d.regime_label
    WINDOW recent AS (PARTITION BY run_id ORDER BY ts ROWS greatest(confirmation_bars, 1) - 1 PRECEDING)
), held AS (
    SELECT *, if(size < 0 AND NOT allow_short OR bear_exit AND regime_label = 'Bear', 0, size) AS position FROM sized
), costed AS (
    SELECT *, coalesce(abs(position - lag(position) OVER (PARTITION BY run_id ORDER BY ts)), 0) * cost_per_trade AS cost
    FROM held
), earned AS (
    SELECT *, coalesce(lag(position) OVER w * return_1d - lag(cost) OVER w, 0) AS r
    FROM costed WINDOW w AS (PARTITION BY run_id ORDER BY ts)
), compounded AS (
    SELECT *, product(1 + r) OVER (PARTITION BY run_id ORDER BY ts) AS e FROM earned
)
SELECT run_id, count(*) AS n_days, sum(cost) AS total_cost, arg_max(e, ts) - 1 AS total_return,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(r) = max(r) THEN 0
            ELSE sqrt(252) * (avg(r) - 0.04 / 252) / stddev_samp(r) END AS sharpe,
       min((e - peak) / nullif(peak, 0)) AS max_drawdown
FROM (SELECT *, max(e) OVER (PARTITION BY run_id ORDER BY ts) AS peak FROM compounded)
GROUP BY run_id
