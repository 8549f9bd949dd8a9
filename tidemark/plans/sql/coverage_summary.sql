SELECT symbol, n_delivered, n_dates, coalesce(clean, 0) AS n_clean, n_dates - n_clean AS n_dropped, first_ts, last_ts,
       coalesce(featured, 0) AS n_features, n_clean - n_features AS n_without_features
FROM (SELECT symbol, count(*) AS n_delivered, count(DISTINCT ts) AS n_dates FROM daily_bars GROUP BY ALL)
LEFT JOIN (SELECT symbol, count(*) AS clean, min(ts) AS first_ts, max(ts) AS last_ts FROM clean_bars GROUP BY ALL)
    USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS featured FROM build_features GROUP BY ALL) USING (symbol)
