WITH steps AS (
    SELECT *, round(sma_ratio_50_200, 9) AS ratio, lag(round(sma_ratio_50_200, 9)) OVER w AS ratio_before,
           round(rsi_14, 9) AS strength, lag(round(rsi_14, 9)) OVER w AS strength_before
    FROM daily_indicators
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, 'golden_cross' AS event_name, sma_ratio_50_200 AS indicator_value, target_return
FROM steps WHERE ratio > 1 AND ratio_before <= 1
UNION ALL
SELECT symbol, ts, 'death_cross', sma_ratio_50_200, target_return FROM steps WHERE ratio < 1 AND ratio_before >= 1
UNION ALL
SELECT symbol, ts, 'overbought', rsi_14, target_return FROM steps WHERE strength > 70 AND strength_before <= 70
UNION ALL
SELECT symbol, ts, 'oversold', rsi_14, target_return FROM steps WHERE strength < 30 AND strength_before >= 30
