WITH settings AS (
    SELECT *, unnest([0, 20, 50, 100]) AS threshold_bp FROM (SELECT unnest([1, 5, 10, 21]) AS horizon)
), changes AS (
    SELECT symbol, horizon,
           lead(close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY ts) / nullif(close, 0) - 1 AS change
    FROM (SELECT *, unnest([1, 5, 10, 21]) AS horizon FROM clean_bars)
    QUALIFY change IS NOT NULL
)
SELECT horizon, threshold_bp, count(DISTINCT symbol) AS n_symbols,
       count(*) FILTER (change < -threshold_bp / 10000) AS n_sell,
       count(*) FILTER (abs(change) <= threshold_bp / 10000) AS n_hold,
       count(*) FILTER (change > threshold_bp / 10000) AS n_buy
FROM settings LEFT JOIN changes USING (horizon)
GROUP BY ALL
