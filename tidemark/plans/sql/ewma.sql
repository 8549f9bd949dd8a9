WITH RECURSIVE averages AS (
    SELECT symbol, ts, n, close AS by_span, close AS by_period FROM intraday_closes WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.ts, b.n, by_span * 11 / 13 + close * 2 / 13, by_period * 13 / 14 + close / 14
    FROM averages a JOIN intraday_closes b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT b.symbol, b.ts, by_span AS ewma_span_12, CASE WHEN n >= 14 THEN by_period END AS ewma_period_14
FROM (SELECT DISTINCT symbol, ts FROM intraday_bars) b
ASOF LEFT JOIN averages a ON a.symbol = b.symbol AND a.ts <= b.ts
