SELECT symbol, ts,
       d.open * (adj_close / d.close) AS open,
       d.high * (adj_close / d.close) AS high,
       d.low * (adj_close / d.close) AS low,
       CASE WHEN d.close > d.high THEN d.high * (adj_close / d.close)
            WHEN d.close < d.low THEN d.low * (adj_close / d.close)
            ELSE adj_close END AS close,
       volume
FROM current_deliveries d
WHERE complete AND d.close <> 0
