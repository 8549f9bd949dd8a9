WITH RECURSIVE averages AS (
    SELECT symbol, ts, n, close AS fast, close AS slow, 0::DOUBLE AS smooth FROM intraday_closes WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.ts, b.n,
           fast + (close - fast) * 2 / 13 AS next_fast, slow + (close - slow) * 2 / 27 AS next_slow,
           smooth + (next_fast - next_slow - smooth) * 2 / 10
    FROM averages a JOIN intraday_closes b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, ts, fast - slow AS macd_line, smooth AS macd_signal, fast - slow - smooth AS macd_hist FROM averages
