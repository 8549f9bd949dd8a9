SELECT *, CASE WHEN count(*) OVER w = 21 AND min(volume) OVER w < max(volume) OVER w
               THEN (volume - avg(volume) OVER w) / stddev_samp(volume) OVER w END AS volume_zscore
FROM (SELECT DISTINCT symbol, ts, volume FROM intraday_bars WHERE volume IS NOT NULL)
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 20 PRECEDING)
