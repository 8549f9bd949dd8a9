WITH forced AS (
    SELECT * FROM clean_bars WHERE symbol IN (SELECT ticker FROM run_configs WHERE force_download)
)
SELECT *, 'forced' AS origin FROM forced
UNION ALL
SELECT *, 'kept' FROM read_cache_files ANTI JOIN forced USING (symbol)
UNION ALL
SELECT *, 'added' FROM clean_bars ANTI JOIN forced USING (symbol) ANTI JOIN read_cache_files USING (symbol, ts)
