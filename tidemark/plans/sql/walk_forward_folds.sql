SELECT symbol, fold,
       min(ts) FILTER (is_train) AS train_start, max(ts) FILTER (is_train) AS train_end,
       min(ts) FILTER (NOT is_train) AS test_start, max(ts) FILTER (NOT is_train) AS test_end,
       count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows
FROM fold_members
GROUP BY ALL
