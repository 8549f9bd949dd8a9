SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no, open, high, low, close, volume
FROM (SELECT DISTINCT ON (symbol, ts) * FROM intraday_bars)
