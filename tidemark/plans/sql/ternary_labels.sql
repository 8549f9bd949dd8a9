SELECT symbol, ts, fwd_return, CASE WHEN fwd_return > 0.002 THEN 1 WHEN fwd_return < -0.002 THEN -1 ELSE 0 END AS target
FROM (
    SELECT *, lead(close, 5) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS fwd_return FROM clean_bars
)
WHERE fwd_return IS NOT NULL
