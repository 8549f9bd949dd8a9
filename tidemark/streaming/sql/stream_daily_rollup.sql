SELECT symbol, ts::DATE AS trade_date, arg_min(b.open, ts) AS open, max(b.high) AS high, min(b.low) AS low,
       CASE WHEN arg_max(b.close, ts) > max(b.high) THEN max(b.high)
            WHEN arg_max(b.close, ts) < min(b.low) THEN min(b.low)
            ELSE arg_max(b.close, ts) END AS close,
       sum(b.volume)::BIGINT AS volume, count(*) AS n_bars
FROM order_bars b
WHERE isfinite(b.open) AND isfinite(b.high) AND isfinite(b.low) AND isfinite(b.close) AND b.volume IS NOT NULL
GROUP BY symbol, trade_date
