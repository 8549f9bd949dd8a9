WITH cached AS (
    SELECT file_name[:-9] AS symbol, count(ts) AS n_cached, max(ts) AS last_cached_ts
    FROM cache_files LEFT JOIN read_cache_files r ON r.symbol = file_name[:-9]
    WHERE ends_with(file_name, '_raw.csv')
    GROUP BY file_name
)
SELECT c.symbol, n_cached, last_cached_ts,
       count(b.ts) FILTER (last_cached_ts IS NULL OR b.ts > last_cached_ts) AS n_newer,
       count(r.close) AS n_compared,
       count(*) FILTER (abs(r.close - b.close) > 1e-6 * abs(b.close)) AS n_repriced,
       n_newer > 0 OR n_repriced > 0 AS stale
FROM cached c
LEFT JOIN clean_bars b ON b.symbol = c.symbol
LEFT JOIN read_cache_files r ON r.symbol = b.symbol AND r.ts = b.ts
GROUP BY c.symbol, n_cached, last_cached_ts
