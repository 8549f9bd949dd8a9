"""Summary statistics and smoothing for regime labels from any source. Labels are compared by exact match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    rank,
    try_divide,
    when,
)

from tidemark.columns import REGIME_NAMES, require_columns
from tidemark.functions.risk import sample_deviation
from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.operators.streaks import add_streak


def count_days(rows: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Count rows per series and label, and add ``share`` and ``frequency_rank``. Null labels are excluded."""
    counts = (
        rows.dropna(subset="regime_label")
        .groupBy(*series.keys, "regime_label")
        .agg(count("*").alias("n_days"))
    )
    return counts.withColumns(
        {
            "share": col("n_days") / F.sum("n_days").over(series.whole),
            "frequency_rank": rank().over(series.whole.orderBy(desc("n_days"))),
        }
    )


def return_stats(
    rows: DataFrame, series: Series = BY_SYMBOL, returns: str = "return_1d"
) -> DataFrame:
    """Compute the mean and volatility of same-day returns, and their unannualised ratio, per series and label."""
    require_columns(rows, ("regime_label", returns))
    stats = (
        rows.dropna(subset=["regime_label", returns])
        .groupBy(*series.keys, "regime_label")
        .agg(
            count("*").alias("n_days"),
            avg(returns).alias("mean_return"),
            sample_deviation(returns).alias("volatility"),
        )
    )
    return stats.withColumn("sharpe_approx", try_divide("mean_return", "volatility"))


def segments(rows: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Collapse each run of equal labels into a time interval that ends at the next run's start or on the last row."""
    require_columns(rows, ("regime_label",))
    label = col("regime_label")
    streaks_df = add_streak(rows, series, "regime_label").withColumns(
        {"_next_label": series.lead(label), "_next_time": series.lead(series.order)}
    )
    return streaks_df.filter(
        label.isNotNull() & ~label.eqNullSafe(col("_next_label"))
    ).select(
        *series.keys,
        col("streak_start").alias("start_ts"),
        coalesce("_next_time", series.order).alias("end_ts"),
        label,
        col("streak").cast("bigint").alias("n_days"),
    )


def compute_transitions(rows: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Compute transition counts and probabilities between the three regimes, per series.

    Only adjacent rows count: no transition is recorded across a row with any other label.
    """
    transitions = rows.withColumns(
        {"from_label": series.lag("regime_label"), "to_label": col("regime_label")}
    )
    counts = (
        transitions.filter(
            col("from_label").isin(*REGIME_NAMES) & col("to_label").isin(*REGIME_NAMES)
        )
        .groupBy(*series.keys, "from_label", "to_label")
        .agg(count("*").alias("n_steps"))
    )
    n_outgoing = F.sum("n_steps").over(Window.partitionBy(*series.keys, "from_label"))
    return counts.withColumn("probability", col("n_steps") / n_outgoing)


def add_stable_label(
    rows: DataFrame, series: Series = BY_SYMBOL, min_days: int = 5
) -> DataFrame:
    """Add ``stable_label``, the latest label to persist for ``min_days`` rows, and ``switched`` to flag its changes."""
    confirmed_label = when(col("streak") >= min_days, col("regime_label"))
    rows = add_streak(rows, series, "regime_label").withColumn(
        "stable_label", series.fill_forward(confirmed_label)
    )
    switched = coalesce(col("stable_label") != series.lag("stable_label"), lit(False))
    return rows.withColumn("switched", switched).drop("streak", "streak_start")


def compute_breadth(positions: DataFrame) -> DataFrame:
    """Compute daily market breadth: the number of series in each regime, the number invested and the mean position."""
    n_bear, n_sideways, n_bull = (
        count_if(col("regime_label") == name) for name in REGIME_NAMES
    )
    n_classified = n_bear + n_sideways + n_bull
    return positions.groupBy("ts").agg(
        count("*").alias("n_symbols"),
        n_bear.alias("n_bear"),
        n_sideways.alias("n_sideways"),
        n_bull.alias("n_bull"),
        (count("*") - n_classified).alias("n_other"),
        try_divide(n_bear, n_classified).alias("bear_share"),
        count_if(col("position") != 0).alias("n_invested"),
        avg("position").alias("mean_position"),
    )
