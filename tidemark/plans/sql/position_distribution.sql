SELECT plan_id, allow_short, symbol, if(size < 0 AND NOT allow_short, 0, size) AS position, count(*) AS n_days
FROM (SELECT *, unnest([false, true]) AS allow_short FROM plan_positions)
GROUP BY ALL
