SELECT *, 0.001 * coalesce(abs(position - lag(position) OVER (PARTITION BY symbol ORDER BY ts)), 0) AS trade_cost
FROM (
    SELECT symbol, ts, signal, regime_label, confirmed_2 AS confirmed_signal,
           (CASE regime_label WHEN 'Bull' THEN 1 WHEN 'Sideways' THEN 0.5 ELSE 0 END)::DOUBLE AS regime_factor,
           greatest(confirmed_signal * regime_factor, 0) + 0.0 AS position
    FROM current_signals JOIN confirm_signals USING (symbol, ts)
)
