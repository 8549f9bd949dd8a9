"""Backtesting of position series: returns, equity curves, risk metrics and trades."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    lit,
    max_by,
    product,
    signum,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from tidemark.columns import REGIME_NAMES, require_columns
from tidemark.functions.risk import total_return
from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.operators.streaks import add_streak
from tidemark.settings import PERIODS_PER_YEAR, STARTING_CAPITAL


def net_return(
    returns: str, position: str, cost: Column | str, series: Series
) -> Column:
    """Compute the return on the previous row's position, net of its transaction cost, or 0 if it is null."""
    return zeroifnull(
        series.lag(position) * col(returns) - zeroifnull(series.lag(cost))
    )


def equity_curve(
    returns: str, series: Series, capital: float | Column = STARTING_CAPITAL
) -> Column:
    """Compound ``capital`` by the returns up to the current row, treating null returns as 0."""
    return product(zeroifnull(returns) + 1).over(series.so_far) * capital


def drawdown(equity_col: str, series: Series) -> Column:
    """Compute the drawdown from the running equity peak, as a fraction of that peak."""
    peak = F.max(equity_col).over(series.so_far)
    return try_divide(col(equity_col) - peak, peak)


def evaluate(
    rows: DataFrame,
    series: Series = BY_SYMBOL,
    *,
    returns: str = "return_1d",
    position: str = "position",
    cost: str = "trade_cost",
    capital: float = STARTING_CAPITAL,
    returns_are_log: bool = False,
) -> DataFrame:
    """Backtest the positions, adding ``strategy_returns``, ``equity_curve`` and ``buy_hold_curve``.

    A position earns the next row's return, and its transaction cost is charged on that row too. If the position or
    the return is null, no return or cost is booked. Costs are zero if the ``cost`` column is absent. Returns are
    compounded as given, which understates performance for log returns; set ``returns_are_log`` to convert the
    column to simple returns first.
    """
    require_columns(rows, (returns, position), "The position table")
    if returns_are_log:
        rows = rows.withColumn(returns, expm1(returns))
    strategy_return = net_return(
        returns, position, cost if cost in rows.columns else lit(0.0), series
    )
    return rows.withColumn("strategy_returns", strategy_return).withColumns(
        {
            "equity_curve": equity_curve("strategy_returns", series, capital),
            "buy_hold_curve": equity_curve(returns, series, capital),
        }
    )


def add_risk_metrics(
    results_df: DataFrame, series: Series = BY_SYMBOL, window_size: int = 63
) -> DataFrame:
    """Add ``drawdown_pct`` and ``rolling_sharpe`` (ignoring the risk-free rate) to the output of ``evaluate``."""
    window = series.last(window_size)
    sharpe = try_divide(
        avg("strategy_returns").over(window),
        stddev_samp("strategy_returns").over(window),
    )
    return results_df.withColumns(
        {
            "drawdown_pct": drawdown("equity_curve", series) * 100,
            "rolling_sharpe": when(
                series.row_number() >= window_size, sharpe * math.sqrt(PERIODS_PER_YEAR)
            ),
        }
    )


def attribute_to_regimes(
    results_df: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Aggregate returns and costs by the regime in which the position was taken, i.e. the previous row's regime."""
    label = col("regime_label")
    lagged_df = results_df.withColumns(
        {
            "regime_group": series.lag(
                when(label.isin(*REGIME_NAMES), label).otherwise("Other")
            ),
            "_held": series.lag("position"),
            "_paid": series.lag("trade_cost"),
        }
    )
    return (
        lagged_df.dropna(subset=["regime_group", "return_1d"])
        .groupBy(*series.keys, "regime_group")
        .agg(
            count("*").alias("n_days"),
            count_if(col("_held") != 0).alias("n_invested"),
            F.sum("return_1d").alias("market_return"),
            F.sum(col("_held") * col("return_1d")).alias("gross_return"),
            F.sum("_paid").alias("costs_paid"),
            F.sum("strategy_returns").alias("net_return"),
        )
    )


def extract_trades(rows: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Return one row per consecutive long or short run, with its gross return. Open trades have a null ``exit_ts``."""
    rows = rows.withColumns(
        {
            "side": signum("position").cast("int"),
            "_next": series.lead(series.order),
            "_earned": col("position") * series.lead("return_1d"),
        }
    )
    invested_df = add_streak(rows, series, "side").filter(col("side") != 0)
    return invested_df.groupBy(*series.keys, col("streak_start").alias("entry_ts")).agg(
        max_by("_next", series.order).alias("exit_ts"),
        F.max("side").alias("side"),
        count("*").alias("n_days"),
        F.max(F.abs("position")).alias("largest_position"),
        total_return(col("_earned")).alias("gross_return"),
    )


def build_equal_weight_portfolio(
    results_df: DataFrame, portfolio: Series = Series(())
) -> DataFrame:
    """Return one row per day for a portfolio weighted equally across the series with a return on that day."""
    daily_df = (
        results_df.filter(col("return_1d").isNotNull())
        .groupBy(*portfolio.row_key)
        .agg(
            count("*").alias("n_symbols"),
            avg("position").alias("mean_position"),
            avg("strategy_returns").alias("portfolio_return"),
            avg("return_1d").alias("benchmark_return"),
        )
    )
    # There is now one row per day, so these windows stay small even without a partition key.
    curves_df = daily_df.withColumns(
        {
            "equity_curve": equity_curve("portfolio_return", portfolio),
            "benchmark_curve": equity_curve("benchmark_return", portfolio),
        }
    )
    return curves_df.withColumn("drawdown", drawdown("equity_curve", portfolio))
