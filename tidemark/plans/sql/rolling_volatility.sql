SELECT symbol, ts,
       CASE WHEN count(r) OVER w21 < 21 THEN NULL WHEN min(r) OVER w21 = max(r) OVER w21 THEN 0
            ELSE stddev_samp(r) OVER w21 * sqrt(252) END AS vol_21,
       CASE WHEN count(r) OVER w63 < 63 THEN NULL WHEN min(r) OVER w63 = max(r) OVER w63 THEN 0
            ELSE stddev_samp(r) OVER w63 * sqrt(252) END AS vol_63,
       vol_21 / nullif(vol_63, 0) AS vol_ratio
FROM (SELECT symbol, ts, return_1 AS r FROM log_returns)
WINDOW w21 AS (PARTITION BY symbol ORDER BY ts ROWS 20 PRECEDING),
       w63 AS (PARTITION BY symbol ORDER BY ts ROWS 62 PRECEDING)
