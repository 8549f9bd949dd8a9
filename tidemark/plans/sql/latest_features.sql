SELECT symbol, ts, close, count(*) OVER (PARTITION BY symbol) AS n_bars,
       * EXCLUDE (symbol, ts, open, high, low, close, volume, target_return, target_label),
       return_1d + return_5d + return_21d + vol_21d + vol_63d + vol_ratio + rsi_14 + roc_10 + macd_hist
           + sma_ratio_50_200 + price_to_sma50 + volume_zscore IS NOT NULL AS complete
FROM daily_indicators
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
