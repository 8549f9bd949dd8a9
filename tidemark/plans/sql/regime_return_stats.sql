SELECT symbol, regime_label, count(*) AS n_days, avg(return_1d) AS mean_return,
       CASE WHEN count(*) > 1 THEN if(min(return_1d) = max(return_1d), 0, stddev_samp(return_1d)) END AS volatility,
       mean_return / nullif(volatility, 0) AS sharpe_approx
FROM daily_returns JOIN current_signals USING (symbol, ts)
WHERE return_1d IS NOT NULL AND regime_label IS NOT NULL
GROUP BY symbol, regime_label
