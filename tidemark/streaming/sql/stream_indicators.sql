WITH RECURSIVE taken AS MATERIALIZED (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
    FROM (
        SELECT * FROM intraday_bars WHERE isfinite(close)
        QUALIFY (ts > max(ts) OVER (PARTITION BY symbol ORDER BY received_at, ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
    )
), averages AS (
    SELECT *, NULL::DOUBLE AS ratio, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss,
           close AS fast, close AS slow, 0::DOUBLE AS smooth
    FROM taken WHERE n = 1
    UNION ALL
    SELECT b.*, b.close / nullif(a.close, 0),
           coalesce(gain * 13 / 14 + greatest(b.close - a.close, 0) / 14, greatest(b.close - a.close, 0)),
           coalesce(loss * 13 / 14 + greatest(a.close - b.close, 0) / 14, greatest(a.close - b.close, 0)),
           fast + (b.close - fast) * 2 / 13 AS next_fast, slow + (b.close - slow) * 2 / 27 AS next_slow,
           smooth + (next_fast - next_slow - smooth) * 2 / 10
    FROM averages a JOIN taken b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, ts, close, ln(CASE WHEN ratio > 0 THEN ratio END) AS return_1,
       CASE WHEN n > 14 THEN 100 * (gain / nullif(gain + loss, 0)) END AS rsi_14, fast - slow - smooth AS macd_hist
FROM averages
