WITH taken AS (
    SELECT * FROM signals
    QUALIFY (ts > max(ts) OVER (PARTITION BY symbol ORDER BY issued_at, ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
), held AS (
    SELECT symbol, ts, issued_at, if(s = lag(s) OVER (PARTITION BY symbol ORDER BY ts), s, 0) AS confirmed_signal,
           (CASE regime_label WHEN 'Bull' THEN 1 WHEN 'Sideways' THEN 0.5 ELSE 0 END)::DOUBLE AS regime_factor,
           greatest(confirmed_signal * regime_factor, 0) + 0.0 AS position
    FROM (SELECT *, last_value(signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts) AS s FROM taken)
)
SELECT *, 0.001 * coalesce(abs(position - lag(position) OVER (PARTITION BY symbol ORDER BY ts)), 0) AS trade_cost
FROM held
