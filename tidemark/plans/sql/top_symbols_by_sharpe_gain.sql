WITH years AS (
    SELECT year(ts)::INT AS calendar_year, symbol, count(*) AS n_days,
           if(min(r) = max(r), 0, sqrt(252) * (avg(r) - 0.04 / 252) / stddev_samp(r)) AS sharpe,
           if(min(h) = max(h), 0, sqrt(252) * (avg(h) - 0.04 / 252) / stddev_samp(h)) AS bh_sharpe,
           sharpe - bh_sharpe AS sharpe_gain
    FROM (SELECT symbol, ts, strategy_returns AS r, return_1d AS h FROM backtest_signals WHERE return_1d IS NOT NULL)
    GROUP BY calendar_year, symbol
    HAVING count(*) >= 63
)
SELECT calendar_year, (row_number() OVER (PARTITION BY calendar_year ORDER BY sharpe_gain DESC, symbol))::INT AS place,
       * EXCLUDE (calendar_year)
FROM years
QUALIFY place <= 10
