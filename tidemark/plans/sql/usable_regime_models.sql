SELECT * REPLACE (if(feature_scale = 0, 1, feature_scale) AS feature_scale),
       list_position(['return_1d', 'vol_21d', 'rsi_14', 'macd_hist'], feature) AS axis
FROM regime_models
WHERE axis IS NOT NULL AND isfinite(feature_mean) AND isfinite(feature_scale) AND isfinite(centre)
