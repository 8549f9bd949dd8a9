WITH days AS (
    SELECT *, sign(position)::INT AS side, lead(ts) OVER w AS next_ts,
           position * coalesce(lead(return_1d) OVER w, 0) AS earned,
           row_number() OVER w - row_number() OVER (PARTITION BY symbol, sign(position) ORDER BY ts) AS stretch
    FROM backtest_signals
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, min(ts) AS entry_ts, arg_max_null(next_ts, ts) AS exit_ts, side, count(*) AS n_days,
       max(abs(position)) AS largest_position, product(1 + earned) - 1 AS gross_return
FROM days
WHERE side <> 0
GROUP BY symbol, side, stretch
