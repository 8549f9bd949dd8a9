SELECT symbol, ts, target, fold, n <= total - (6 - fold) * (total // 6) AS is_train
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS fold
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n, count(*) OVER (PARTITION BY symbol) AS total
        FROM ternary_labels
    )
)
WHERE total >= 6 AND n <= total - (5 - fold) * (total // 6)
