WITH stretches AS (
    SELECT symbol, regime_label, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS n_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)
                  - row_number() OVER (PARTITION BY symbol, regime_label ORDER BY ts) AS stretch
        FROM current_signals
    )
    GROUP BY symbol, regime_label, stretch
)
SELECT symbol, start_ts, coalesce(lead(start_ts) OVER (PARTITION BY symbol ORDER BY start_ts), last_ts) AS end_ts,
       regime_label, n_days
FROM stretches
QUALIFY regime_label IS NOT NULL
