SELECT symbol, ts, 100 * (close / nullif(lag(close, 10) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1) AS roc_10
FROM intraday_closes
