SELECT symbol, ts,
       CASE WHEN n >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN n >= 200 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 199 PRECEDING) END AS sma_200,
       sma_50 / nullif(sma_200, 0) AS sma_ratio_50_200,
       close / nullif(sma_50, 0) AS price_to_sma50
FROM intraday_closes
