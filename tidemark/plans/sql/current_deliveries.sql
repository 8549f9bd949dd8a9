SELECT *,
       coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(adj_close)
                AND volume IS NOT NULL, false) AS complete
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
