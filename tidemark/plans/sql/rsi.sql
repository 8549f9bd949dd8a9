WITH RECURSIVE averages AS (
    SELECT *, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss FROM intraday_closes WHERE n = 1
    UNION ALL
    SELECT b.*,
           coalesce(gain * 13 / 14 + greatest(b.close - a.close, 0) / 14, greatest(b.close - a.close, 0)),
           coalesce(loss * 13 / 14 + greatest(a.close - b.close, 0) / 14, greatest(a.close - b.close, 0))
    FROM averages a JOIN intraday_closes b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, ts, CASE WHEN n > 14 THEN 100 * (gain / nullif(gain + loss, 0)) END AS rsi_14 FROM averages
