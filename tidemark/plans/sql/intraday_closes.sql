SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
FROM (SELECT DISTINCT symbol, ts, close FROM intraday_bars WHERE isfinite(close))
