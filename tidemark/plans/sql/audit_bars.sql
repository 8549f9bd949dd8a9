SELECT symbol, ts, fetched_at,
       CASE WHEN NOT complete THEN 'missing_value' WHEN close = 0 THEN 'zero_close'
            WHEN close > high THEN 'close_above_high' WHEN close < low THEN 'close_below_low' END AS issue,
       nullif(concat_ws(',', if(isfinite(open), NULL, 'open'), if(isfinite(high), NULL, 'high'),
                        if(isfinite(low), NULL, 'low'), if(isfinite(close), NULL, 'close'),
                        if(isfinite(adj_close), NULL, 'adj_close'), if(volume IS NULL, 'volume', NULL)),
              '') AS missing_columns,
       issue IN ('missing_value', 'zero_close') AS dropped
FROM current_deliveries
WHERE issue IS NOT NULL
