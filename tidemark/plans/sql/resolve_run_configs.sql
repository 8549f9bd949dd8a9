WITH runs AS (
    SELECT run_id, ticker,
           CASE WHEN start_date IS NULL THEN DATE '2015-01-01'
                WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') THEN try_cast(start_date AS DATE)
           END AS start_date,
           CASE WHEN end_date IS NULL THEN DATE '2024-01-01'
                WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE)
           END AS end_date,
           if(model_type = 'xgb', 'xgb', 'rf') AS model_type,
           coalesce(allow_short, false) AS allow_short,
           coalesce(bear_exit, true) AS bear_exit,
           if(isfinite(cost_per_trade), cost_per_trade, 0.001) AS cost_per_trade,
           coalesce(confirmation_bars, 2) AS confirmation_bars
    FROM run_configs
), counted AS (
    SELECT runs.*, count(ts) AS n_bars
    FROM runs LEFT JOIN clean_bars ON symbol = ticker AND ts >= start_date AND ts < end_date
    GROUP BY ALL
)
SELECT *, CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date' WHEN n_bars = 0 THEN 'no_data'
               WHEN n_bars < 215 THEN 'too_short' ELSE 'ok' END AS status
FROM counted
