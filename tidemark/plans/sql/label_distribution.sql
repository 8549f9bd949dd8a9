SELECT symbol, target, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM ternary_labels
GROUP BY symbol, target
