WITH RECURSIVE ratios AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n,
           close / nullif(lag(close, 1) OVER w, 0) AS over_1,
           close / nullif(lag(close, 5) OVER w, 0) AS over_5,
           close / nullif(lag(close, 10) OVER w, 0) AS over_10,
           close / nullif(lag(close, 21) OVER w, 0) AS over_21,
           lead(close, 5) OVER w / nullif(close, 0) AS ahead,
           ln(CASE WHEN over_1 > 0 THEN over_1 END) AS return_1d
    FROM clean_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), averages AS (
    SELECT symbol, n, close AS price, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss,
           0::DOUBLE AS fast, 0::DOUBLE AS slow, 0::DOUBLE AS smooth, close AS origin
    FROM ratios WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.n, b.close,
           coalesce(a.gain * 13 / 14 + greatest(b.close - a.price, 0) / 14, greatest(b.close - a.price, 0)),
           coalesce(a.loss * 13 / 14 + greatest(a.price - b.close, 0) / 14, greatest(a.price - b.close, 0)),
           a.fast + (b.close - a.origin - a.fast) * 2 / 13 AS next_fast,
           a.slow + (b.close - a.origin - a.slow) * 2 / 27 AS next_slow,
           a.smooth + (next_fast - next_slow - a.smooth) * 2 / 10,
           a.origin
    FROM averages a JOIN ratios b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, ts, open, high, low, close, volume, return_1d,
       ln(CASE WHEN over_5 > 0 THEN over_5 END) AS return_5d,
       ln(CASE WHEN over_21 > 0 THEN over_21 END) AS return_21d,
       CASE WHEN count(return_1d) OVER w21 < 21 THEN NULL WHEN min(return_1d) OVER w21 = max(return_1d) OVER w21 THEN 0
            ELSE stddev_samp(return_1d) OVER w21 * sqrt(252) END AS vol_21d,
       CASE WHEN count(return_1d) OVER w63 < 63 THEN NULL WHEN min(return_1d) OVER w63 = max(return_1d) OVER w63 THEN 0
            ELSE stddev_samp(return_1d) OVER w63 * sqrt(252) END AS vol_63d,
       vol_21d / nullif(vol_63d, 0) AS vol_ratio,
       CASE WHEN n > 14 THEN 100 * (gain / nullif(gain + loss, 0)) END AS rsi_14,
       100 * (over_10 - 1) AS roc_10,
       fast - slow - smooth AS macd_hist,
       CASE WHEN n >= 200 THEN avg(close) OVER w50 / nullif(avg(close) OVER w200, 0) END AS sma_ratio_50_200,
       CASE WHEN n >= 50 THEN close / nullif(avg(close) OVER w50, 0) END AS price_to_sma50,
       CASE WHEN n >= 21 AND min(volume) OVER w21 < max(volume) OVER w21
            THEN (volume - avg(volume) OVER w21) / stddev_samp(volume) OVER w21 END AS volume_zscore,
       ln(CASE WHEN ahead > 0 THEN ahead END) AS target_return,
       CASE WHEN target_return > 0 THEN 1 ELSE 0 END AS target_label
FROM ratios JOIN averages USING (symbol, n)
WINDOW w21 AS (PARTITION BY symbol ORDER BY ts ROWS 20 PRECEDING),
       w50 AS (PARTITION BY symbol ORDER BY ts ROWS 49 PRECEDING),
       w63 AS (PARTITION BY symbol ORDER BY ts ROWS 62 PRECEDING),
       w200 AS (PARTITION BY symbol ORDER BY ts ROWS 199 PRECEDING)
