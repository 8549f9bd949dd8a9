"""Return and risk metrics for trading books that report their own positions, returns and costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tidemark.functions.series import BY_BOOK
from tidemark.operators import backtest, performance
from tidemark.operators.positions import turnover
from tidemark.plans import inputs
from tidemark.settings import Strategy


def trade_costs(
    spark: SparkSession, data_dir: str, rate: float = Strategy.cost_per_trade
) -> DataFrame:
    """Compute trade costs as a flat ``rate`` on turnover, with a running total per book."""
    trades = inputs.load_book_entries(spark, data_dir).select(
        *BY_BOOK.row_key, turnover(col("position"), BY_BOOK).alias("turnover")
    )
    costs = trades.withColumn("model_cost", col("turnover") * rate)
    return costs.withColumn(
        "total_model_cost", F.sum("model_cost").over(BY_BOOK.so_far)
    )


def evaluate_positions(
    spark: SparkSession,
    data_dir: str,
    returns: str = "returns",
    position: str = "position",
    cost: str = "trade_cost",
) -> DataFrame:
    """Compute each book's daily strategy returns and equity curve, plus the buy-and-hold curve of its fund."""
    entries = inputs.load_book_entries(spark, data_dir)
    results = backtest.evaluate(
        entries, BY_BOOK, returns=returns, position=position, cost=cost
    )
    return results.select(
        *BY_BOOK.row_key, "strategy_returns", "equity_curve", "buy_hold_curve"
    )


def performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's dashboard series: both equity curves, daily return, drawdown and rolling Sharpe ratio."""
    return backtest.add_risk_metrics(evaluate_positions(spark, data_dir), BY_BOOK)


def yearly_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and risk metrics per book and calendar year."""
    daily_results = evaluate_positions(spark, data_dir).withColumn(
        "calendar_year", year("ts")
    )
    return performance.risk_figures(
        daily_results, BY_BOOK.split_by("calendar_year"), "strategy_returns"
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each book's drawdown periods with their depth, duration and recovery date."""
    return performance.underwater_spells(evaluate_positions(spark, data_dir), BY_BOOK)
