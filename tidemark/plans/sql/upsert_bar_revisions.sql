SELECT * EXCLUDE (complete)
FROM current_deliveries
JOIN (
    SELECT symbol, ts, min(fetched_at) AS first_fetched_at, count(DISTINCT fetched_at) AS n_versions
    FROM daily_bars GROUP BY ALL
) USING (symbol, ts)
