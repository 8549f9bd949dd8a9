WITH tickers AS (
    SELECT ticker AS symbol,
           ticker || '_raw.csv' IN (SELECT file_name FROM cache_files) AND bool_or(force_download) IS NOT TRUE AS hit
    FROM run_configs WHERE ticker IS NOT NULL GROUP BY ticker
)
SELECT *, 'cache' AS source FROM read_cache_files WHERE symbol IN (SELECT symbol FROM tickers WHERE hit)
UNION ALL
SELECT *, 'provider' FROM clean_bars
WHERE symbol IN (SELECT symbol FROM tickers WHERE NOT hit) AND ts >= DATE '2015-01-01' AND ts < DATE '2024-01-01'
