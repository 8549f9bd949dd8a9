SELECT symbol, ts, s AS filled_signal,
       if(s = lag(s, 1) OVER w, s, 0) AS confirmed_2,
       if(s = lag(s, 2) OVER w, confirmed_2, 0) AS confirmed_3,
       if(s = lag(s, 3) OVER w AND s = lag(s, 4) OVER w, confirmed_3, 0) AS confirmed_5
FROM (SELECT *, last_value(signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts) AS s FROM current_signals)
WINDOW w AS (PARTITION BY symbol ORDER BY ts)
