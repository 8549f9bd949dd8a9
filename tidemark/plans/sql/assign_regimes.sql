WITH distances AS (
    SELECT model_id, symbol, ts, return_1d, cluster_no,
           sqrt(sum(((value - feature_mean) / feature_scale - centre) ** 2)) AS distance
    FROM (
        SELECT symbol, ts, return_1d, unnest([1, 2, 3, 4]) AS axis,
               unnest([return_1d, vol_21d, rsi_14, macd_hist]) AS value
        FROM daily_indicators WHERE return_1d + vol_21d + rsi_14 + macd_hist IS NOT NULL
    ) JOIN usable_regime_models USING (axis)
    GROUP BY ALL
), nearest AS (
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY model_id, symbol, ts ORDER BY distance, cluster_no) = 1
), ranks AS (
    SELECT model_id, cluster_no,
           (row_number() OVER (PARTITION BY model_id ORDER BY avg(return_1d), cluster_no) - 1)::INT AS regime
    FROM nearest GROUP BY model_id, cluster_no
)
SELECT model_id, symbol, ts, cluster_no, distance, regime, ['Bear', 'Sideways', 'Bull'][regime + 1] AS regime_label
FROM (SELECT symbol, ts, unnest((SELECT list(DISTINCT model_id) FROM usable_regime_models)) AS model_id FROM clean_bars)
LEFT JOIN nearest USING (model_id, symbol, ts)
LEFT JOIN ranks USING (model_id, cluster_no)
