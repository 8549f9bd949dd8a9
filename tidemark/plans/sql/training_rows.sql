SELECT * EXCLUDE (open, high, low, close, volume, target_return, target_label, change),
       CASE WHEN change > 0.002 THEN 1 WHEN change < -0.002 THEN -1 ELSE 0 END AS target
FROM (
    SELECT *, lead(close, 5) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS change
    FROM build_features
)
WHERE change IS NOT NULL
