SELECT symbol, ts, ln(CASE WHEN ratio > 0 THEN ratio END) AS target_return, if(target_return > 0, 1, 0) AS target_label
FROM (SELECT *, lead(close, 5) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) AS ratio FROM intraday_closes)
