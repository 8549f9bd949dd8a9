"""Derive positions and trade costs from signals and regime labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tidemark.columns import BEAR, require_columns
from tidemark.functions.scalars import finite_or_null, literal_map
from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.operators.streaks import add_streak
from tidemark.settings import Strategy


def add_signal_persistence(signals: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Add ``filled_signal``, the forward-filled signal, and ``streak``, its current run length in rows."""
    filled_df = signals.withColumn("filled_signal", series.fill_forward("signal"))
    return add_streak(filled_df, series, "filled_signal").drop("streak_start")


def confirmed_signal(confirmation_bars: int | Column) -> Column:
    """Return the signal once it has persisted for ``confirmation_bars`` rows, else 0.

    Requires the columns added by ``add_signal_persistence``.
    """
    return zeroifnull(when(col("streak") >= confirmation_bars, col("filled_signal")))


def regime_factor(allocation: Mapping[str, float] | Column) -> Column:
    """Look up the capital fraction for ``regime_label`` by exact match in ``allocation``, defaulting to 0."""
    allocation_map = (
        allocation if isinstance(allocation, Column) else literal_map(allocation)
    )
    return zeroifnull(try_element_at(allocation_map, col("regime_label")))


def sized_position(
    signal: Column, factor: Column, allow_short: bool | Column
) -> Column:
    """Return ``signal * factor``, uncapped. Short positions are set to 0 unless ``allow_short`` is true."""
    size = signal * factor
    return when((size > 0) | ((size < 0) & allow_short), size).otherwise(0.0)


def apply_bear_exit(position: Column, bear_exit: bool | Column = True) -> Column:
    """Set the position to 0 in the Bear regime if ``bear_exit`` is true, regardless of signal and allocation."""
    return when((col("regime_label") == BEAR) & bear_exit, 0.0).otherwise(position)


def turnover(position: Column, series: Series) -> Column:
    """Return the absolute position change from the previous row; 0 on the first row or if either position is null."""
    return zeroifnull(F.abs(position - series.lag(position)))


def size_positions(df: DataFrame, series: Series, strategy: Strategy) -> DataFrame:
    """Apply the strategy-dependent part of ``add_positions`` to the output of ``add_signal_persistence``."""
    df = df.withColumns(
        {
            "confirmed_signal": confirmed_signal(strategy.confirmation_bars),
            "regime_factor": regime_factor(strategy.allocation),
        }
    )
    position = sized_position(
        col("confirmed_signal"), col("regime_factor"), strategy.allow_short
    )
    df = df.withColumn("position", apply_bear_exit(position, strategy.bear_exit))
    return df.withColumn(
        "trade_cost", turnover(col("position"), series) * strategy.cost_per_trade
    )


def add_positions(
    signals: DataFrame, series: Series = BY_SYMBOL, strategy: Strategy = Strategy()
) -> DataFrame:
    """Add ``confirmed_signal``, ``regime_factor``, ``position`` and ``trade_cost``."""
    require_columns(signals, ("signal", "regime_label"), "The signal table")
    return size_positions(
        add_signal_persistence(signals, series), series, strategy
    ).drop("filled_signal", "streak")


def summarise_positions(
    df: DataFrame, series: Series = BY_SYMBOL, strategy: Strategy = Strategy()
) -> DataFrame:
    """Aggregate ``n_rows``, ``n_bear_rows`` and ``total_cost`` by series and position ``size`` before the Bear exit."""
    size = sized_position(
        col("confirmed_signal"), col("regime_factor"), strategy.allow_short
    )
    return df.groupBy(*series.keys, size.alias("size")).agg(
        count("*").alias("n_rows"),
        count_if(col("regime_label") == BEAR).alias("n_bear_rows"),
        F.sum("trade_cost").alias("total_cost"),
    )


def get_allocations_by_plan(plans: DataFrame) -> DataFrame:
    """Return one row per ``plan_id`` with its ``allocation`` map. Null and non-finite fractions become 0."""
    entry = struct("regime_label", zeroifnull(finite_or_null("fraction")))
    return plans.groupBy("plan_id").agg(
        map_from_entries(collect_set(entry)).alias("allocation")
    )
