SELECT symbol, ts,
       CASE WHEN min(COLUMNS('_')) OVER w = max(COLUMNS('_')) OVER w THEN 0
            ELSE (COLUMNS('_') - avg(COLUMNS('_')) OVER w) / stddev_pop(COLUMNS('_')) OVER w END
FROM (SELECT * EXCLUDE (target_return, target_label) FROM build_features)
WINDOW w AS (PARTITION BY symbol)
