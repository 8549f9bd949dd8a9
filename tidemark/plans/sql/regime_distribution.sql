SELECT symbol, regime_label, count(*) AS n_days, count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share,
       (rank() OVER (PARTITION BY symbol ORDER BY count(*) DESC))::INT AS frequency_rank
FROM current_signals
WHERE regime_label IS NOT NULL
GROUP BY symbol, regime_label
