SELECT *, CASE WHEN fwd_return > 0.002 THEN 1 WHEN fwd_return < -0.002 THEN -1 ELSE 0 END AS target
FROM (
    SELECT book_id, ts, round(sum(returns) OVER w, 10) AS fwd_return
    FROM current_entries
    WINDOW w AS (PARTITION BY book_id ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
    QUALIFY count(returns) OVER w = 5
)
