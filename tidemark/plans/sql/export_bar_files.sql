SELECT symbol || '_raw.csv' AS file_name, symbol, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(close, ts) AS last_close, sum(volume)::BIGINT AS total_volume
FROM clean_bars
GROUP BY symbol
