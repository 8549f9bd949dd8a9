SELECT symbol, from_label, regime_label AS to_label, count(*) AS n_steps,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, from_label) AS probability
FROM (SELECT *, lag(regime_label) OVER (PARTITION BY symbol ORDER BY ts) AS from_label FROM current_signals)
WHERE from_label IN ('Bear', 'Sideways', 'Bull') AND regime_label IN ('Bear', 'Sideways', 'Bull')
GROUP BY symbol, from_label, regime_label
