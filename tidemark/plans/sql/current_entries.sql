SELECT book_id, ts,
       CASE WHEN isfinite(position) THEN position END AS position,
       CASE WHEN isfinite(returns) THEN returns END AS returns,
       CASE WHEN isfinite(trade_cost) THEN trade_cost END AS trade_cost
FROM book_entries
QUALIFY row_number() OVER (PARTITION BY book_id, ts ORDER BY booked_at DESC) = 1
