SELECT *, avg(accuracy) OVER w AS mean_accuracy, stddev_pop(accuracy) OVER w AS std_accuracy
FROM (
    SELECT symbol, fold, count(*) AS n_scored, count(*) FILTER (signal = target) AS n_correct,
           n_correct / n_scored AS accuracy
    FROM fold_members JOIN current_signals USING (symbol, ts)
    WHERE NOT is_train AND signal IS NOT NULL
    GROUP BY symbol, fold
)
WINDOW w AS (PARTITION BY symbol)
