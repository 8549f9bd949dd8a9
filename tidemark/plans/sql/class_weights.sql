SELECT symbol, fold, target, count(*) AS n_rows, sum(count(*)) OVER w / (count(*) * count(*) OVER w) AS weight
FROM fold_members
WHERE is_train
GROUP BY symbol, fold, target
WINDOW w AS (PARTITION BY symbol, fold)
