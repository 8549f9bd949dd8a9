WITH classes AS (
    SELECT symbol, class, count(*) FILTER (target = class) AS support,
           count(*) FILTER (target = class AND signal = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (signal = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([-1, 0, 1]) AS class FROM ternary_labels JOIN current_signals USING (symbol, ts))
    WHERE signal IS NOT NULL
    GROUP BY symbol, class
), lines AS (
    SELECT symbol, ['sell', 'hold', 'buy'][class + 2] AS row_name, p AS precision, r AS recall, f AS f1, support
    FROM classes
    UNION ALL
    SELECT symbol, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY symbol
    UNION ALL
    SELECT symbol, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY symbol
)
SELECT * FROM lines JOIN (SELECT symbol, sum(hits) / sum(support) AS accuracy FROM classes GROUP BY ALL) USING (symbol)
