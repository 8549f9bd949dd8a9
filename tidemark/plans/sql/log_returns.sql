SELECT symbol, ts, ln(CASE WHEN COLUMNS('return') > 0 THEN COLUMNS('return') END)
FROM (
    SELECT symbol, ts,
           close / nullif(lag(close, 1) OVER w, 0) AS return_1,
           close / nullif(lag(close, 5) OVER w, 0) AS return_5,
           close / nullif(lag(close, 21) OVER w, 0) AS return_21
    FROM intraday_closes
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
