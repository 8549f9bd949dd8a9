"""Jobs that build positions, backtests and performance reports from the research desk's signals."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    row_number,
    year,
    zeroifnull,
)

from tidemark.columns import BAR_KEY, BEAR
from tidemark.functions.risk import sharpe_ratio
from tidemark.functions.scalars import finite_or_null
from tidemark.functions.series import BY_SYMBOL
from tidemark.operators import (
    backtest,
    confidence,
    indicators,
    performance,
    positions,
    regime_labels,
)
from tidemark.plans import inputs
from tidemark.session import collect_bounded
from tidemark.settings import Strategy
from tidemark.sources.tables import read_table, write_table
from tidemark.sources.workspace import resolve_output_folder


def generate_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Size confirmed signals by regime and write them to ``positions`` with their transaction costs.

    Also writes ``position_report`` with row counts, Bear row counts and costs per symbol and position size.
    """
    output_dir = resolve_output_folder(spark, out_dir, "strategy")
    daily_positions = positions.add_positions(
        inputs.load_desk_signals(spark, data_dir), strategy=strategy
    )
    table = write_table(daily_positions, f"{output_dir}/positions")
    write_table(
        positions.summarise_positions(table, strategy=strategy),
        f"{output_dir}/position_report",
    )
    return table


def confirm_signals(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (2, 3, 5)
) -> DataFrame:
    """Fill missing signals and apply a persistence filter for each confirmation length in ``lengths``."""
    confirmed_columns = [
        positions.confirmed_signal(length).alias(f"confirmed_{length}")
        for length in lengths
    ]
    return positions.add_signal_persistence(
        inputs.load_desk_signals(spark, data_dir)
    ).select(*BAR_KEY, "filled_signal", *confirmed_columns)


def position_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per symbol, position size and allocation plan, with and without shorting, before the Bear exit."""
    # Within a plan, size depends only on the signal and label, so pre-aggregate before the cross join.
    signal_counts = (
        _positions(spark, data_dir)
        .groupBy("symbol", "confirmed_signal", "regime_label")
        .count()
    )
    plan_counts = _cross_join_allocation_plans(signal_counts, data_dir).withColumn(
        "allow_short", explode(lit([False, True]))
    )
    position_size = positions.sized_position(
        col("confirmed_signal"), col("regime_factor"), col("allow_short")
    )
    return plan_counts.groupBy(
        "plan_id", "allow_short", "symbol", position_size.alias("position")
    ).agg(F.sum("count").alias("n_days"))


def bear_exit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bear days, changed positions, and costs with and without the Bear exit per allocation plan and symbol."""
    strategy = Strategy()
    series = BY_SYMBOL.split_by("plan_id")
    position_size = positions.sized_position(
        col("confirmed_signal"), col("regime_factor"), strategy.allow_short
    )
    plan_positions = _cross_join_allocation_plans(
        _positions(spark, data_dir), data_dir
    ).withColumn("position", position_size)

    position = col("position")
    is_bear = col("regime_label") == BEAR
    turnover = plan_positions.withColumns(
        {
            "without_exit": positions.turnover(position, series),
            "with_exit": positions.turnover(
                positions.apply_bear_exit(position), series
            ),
        }
    )
    return turnover.groupBy("plan_id", "symbol").agg(
        count_if(is_bear).alias("n_bear_days"),
        count_if(is_bear & (position != 0)).alias("n_changed"),
        (F.sum("without_exit") * strategy.cost_per_trade).alias("cost_without_exit"),
        (F.sum("with_exit") * strategy.cost_per_trade).alias("cost_with_exit"),
    )


def market_regime_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth by regime and the strategy's exposure."""
    return regime_labels.compute_breadth(_positions(spark, data_dir))


def backtest_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Write daily returns and equity curves for the strategy and buy-and-hold to ``backtest_results`` as CSV."""
    results = _run_backtest(spark, data_dir, strategy).select(
        *BAR_KEY,
        "position",
        "trade_cost",
        "return_1d",
        "strategy_returns",
        "equity_curve",
        "buy_hold_curve",
    )
    return write_table(
        results,
        f"{resolve_output_folder(spark, out_dir, 'strategy')}/backtest_results",
        "csv",
    )


def performance_report(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute eleven return and risk metrics per symbol, covering the strategy and buy-and-hold."""
    return performance.report(_run_backtest(spark, data_dir, strategy))


def buy_and_hold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy-and-hold return, Sharpe ratio and maximum drawdown for each symbol."""
    daily_returns = indicators.add(
        inputs.daily_bars(spark, data_dir), BY_SYMBOL, indicators.DAILY_RETURN
    )
    metrics = performance.risk_figures(
        daily_returns.dropna(subset="return_1d"), BY_SYMBOL, "return_1d"
    )
    return metrics.select("symbol", "n_days", *performance.BENCHMARK_FIGURES)


def performance_by_regime(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Attribute each symbol's gross return, costs and net return to the regime in which the position was taken."""
    return backtest.attribute_to_regimes(_run_backtest(spark, data_dir, strategy))


def trade_ledger(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return per-trade results from entry to exit, complementing the performance report's daily win rate."""
    return backtest.extract_trades(_run_backtest(spark, data_dir, strategy))


def equal_weight_portfolio(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Backtest an equal-weight, daily rebalanced portfolio of all symbols against buy-and-hold."""
    return backtest.build_equal_weight_portfolio(
        _run_backtest(spark, data_dir, strategy)
    )


def top_symbols_by_sharpe_gain(
    spark: SparkSession, data_dir: str, top_n: int = 10, min_days: int = 63
) -> DataFrame:
    """Return the ``top_n`` symbols per year, ranked by the strategy's Sharpe ratio gain over buy-and-hold."""
    yearly_metrics = (
        _run_backtest(spark, data_dir)
        .dropna(subset="return_1d")
        .groupBy(year("ts").alias("calendar_year"), "symbol")
        .agg(
            count("*").alias("n_days"),
            sharpe_ratio(col("strategy_returns")).alias("sharpe"),
            sharpe_ratio(col("return_1d")).alias("bh_sharpe"),
        )
        .filter(col("n_days") >= min_days)
        .withColumn("sharpe_gain", col("sharpe") - col("bh_sharpe"))
    )
    # Spark applies the limit in each task before the shuffle, which avoids sending all of a year's symbols to one task.
    rank = row_number().over(
        Window.partitionBy("calendar_year").orderBy(desc("sharpe_gain"), "symbol")
    )
    top_symbols = yearly_metrics.withColumn("place", rank).filter(col("place") <= top_n)
    return top_symbols.select(
        "calendar_year",
        "place",
        "symbol",
        "n_days",
        "sharpe",
        "bh_sharpe",
        "sharpe_gain",
    )


def sharpe_gain_confidence(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each symbol's Sharpe ratio gain over buy-and-hold."""
    return confidence.bootstrap_sharpe_gain_intervals(
        _run_backtest(spark, data_dir, strategy)
    )


def strategy_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    confirmation_bars: Sequence[int] = (1, 2, 3, 5),
    costs_bp: Sequence[int] = (0, 10, 20),
) -> DataFrame:
    """Backtest each symbol over a grid of confirmation length, shorting and cost rate to measure cost sensitivity."""
    # Explode the position settings after the last shuffle so the replicated rows are not shuffled.
    signals = positions.add_signal_persistence(
        inputs.load_signals_with_returns(spark, data_dir)
    )
    signals = signals.withColumn(
        "confirmation_bars", explode(lit(list(confirmation_bars)))
    )
    signals = signals.withColumn("allow_short", explode(lit([False, True])))

    series = BY_SYMBOL.split_by("confirmation_bars", "allow_short")
    strategy = Strategy(
        confirmation_bars=col("confirmation_bars"), allow_short=col("allow_short")
    )
    return performance.figures_by_cost(
        positions.size_positions(signals, series, strategy), series, costs_bp
    )


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.add_positions(inputs.load_desk_signals(spark, data_dir))


def _run_backtest(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    return backtest.evaluate(
        positions.add_positions(
            inputs.load_signals_with_returns(spark, data_dir), strategy=strategy
        )
    )


def _cross_join_allocation_plans(df: DataFrame, data_dir: str) -> DataFrame:
    """Replicate each row per allocation plan, adding ``plan_id`` and the plan's ``regime_factor``."""
    plans = read_table(df.sparkSession, data_dir, "allocation_plans")
    plan_ids = sorted(
        {
            plan_id
            for (plan_id,) in collect_bounded(
                plans.select("plan_id"), "The table of allocation plans"
            )
        }
    )
    replicated = df.withColumn(
        "plan_id", explode(from_json(lit(json.dumps(plan_ids)), "array<bigint>"))
    )
    # Safe to broadcast: ``collect_bounded`` has already checked the table's row count.
    joined = replicated.join(broadcast(plans), ["plan_id", "regime_label"], "left")
    return joined.withColumn(
        "regime_factor", zeroifnull(finite_or_null("fraction"))
    ).drop("fraction")
