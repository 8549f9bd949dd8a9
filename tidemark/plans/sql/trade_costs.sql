SELECT *, sum(model_cost) OVER (PARTITION BY book_id ORDER BY ts) AS total_model_cost
FROM (
    SELECT book_id, ts, coalesce(abs(position - lag(position) OVER (PARTITION BY book_id ORDER BY ts)), 0) AS turnover,
           0.001 * turnover AS model_cost
    FROM current_entries
)
