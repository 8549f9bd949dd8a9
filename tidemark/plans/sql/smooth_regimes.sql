WITH settled AS (
    SELECT *, count(regime_label) OVER w = 5 AND min(regime_label) OVER w = max(regime_label) OVER w AS holds
    FROM current_signals
    WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 4 PRECEDING)
), carried AS (
    SELECT symbol, ts, regime_label,
           last_value(if(holds, regime_label, NULL) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts) AS stable_label
    FROM settled
)
SELECT *, coalesce(stable_label <> lag(stable_label) OVER (PARTITION BY symbol ORDER BY ts), false) AS switched
FROM carried
