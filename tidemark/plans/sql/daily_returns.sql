SELECT symbol, ts, ln(CASE WHEN ratio > 0 THEN ratio END) AS return_1d
FROM (SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) AS ratio FROM clean_bars)
