WITH points AS (
    SELECT symbol, ts, label,
           CASE WHEN min(COLUMNS('_')) OVER w = max(COLUMNS('_')) OVER w THEN 0
                ELSE (COLUMNS('_') - avg(COLUMNS('_')) OVER w) / stddev_pop(COLUMNS('_')) OVER w END
    FROM (
        SELECT symbol, ts, regime_label AS label, return_1d, vol_21d, rsi_14, macd_hist
        FROM build_features JOIN current_signals USING (symbol, ts)
        WHERE regime_label IN ('Bear', 'Sideways', 'Bull')
    )
    WINDOW w AS (PARTITION BY symbol)
), means AS (
    SELECT p.symbol, p.ts, p.label, q.label AS other,
           avg(sqrt((p.return_1d - q.return_1d) ** 2 + (p.vol_21d - q.vol_21d) ** 2 + (p.rsi_14 - q.rsi_14) ** 2
                    + (p.macd_hist - q.macd_hist) ** 2)) FILTER (p.ts <> q.ts) AS distance
    FROM points p JOIN points q USING (symbol)
    GROUP BY ALL
), scores AS (
    SELECT symbol, ts, label, min(distance) FILTER (other = label) AS a, min(distance) FILTER (other <> label) AS b
    FROM means GROUP BY ALL
)
SELECT symbol, count(*) AS n_rows, count(DISTINCT label)::INT AS n_regimes,
       CASE WHEN n_regimes > 1 THEN avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS silhouette
FROM scores
GROUP BY symbol
