SELECT ts, count(*) AS n_symbols, count(*) FILTER (regime_label = 'Bear') AS n_bear,
       count(*) FILTER (regime_label = 'Sideways') AS n_sideways, count(*) FILTER (regime_label = 'Bull') AS n_bull,
       n_symbols - n_bear - n_sideways - n_bull AS n_other, n_bear / nullif(n_symbols - n_other, 0) AS bear_share,
       count(*) FILTER (position <> 0) AS n_invested, avg(position) AS mean_position
FROM generate_positions
GROUP BY ts
