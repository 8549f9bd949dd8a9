"""Walk-forward validation: expanding training sets, each followed by a test period.

The timeline is split into ``n_folds + 1`` equal periods, numbered from 0, with the remainder added to period 0.
Fold ``k`` tests on period ``k`` and trains on all earlier periods. Fold ``n_folds + 1`` therefore trains on all
the data and represents the final refit.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit, sequence

from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.settings import N_FOLDS


def add_period(
    df: DataFrame, series: Series = BY_SYMBOL, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``period`` by splitting each series on its own row count. Series with fewer rows than periods are dropped."""
    df = df.withColumns(
        {"_rows": count("*").over(series.entire), "_row": series.row_number()}
    )
    periods_after = expr(f"(_rows - _row) div (_rows div {n_folds + 1})")
    period = greatest(n_folds - periods_after, lit(0)).cast("int")
    return (
        df.filter(col("_rows") > n_folds)
        .withColumn("period", period)
        .drop("_rows", "_row")
    )


def get_test_period_starts(df: DataFrame, n_folds: int = N_FOLDS) -> list[date]:
    """Return the test period start dates shared by all series, or an empty list if there are too few dates.

    Splitting on a shared calendar prevents look-ahead leakage between symbols in a pooled model.
    """
    dates = sorted(
        day for (day,) in df.select(col("ts").cast("date")).distinct().collect()
    )
    period_length = len(dates) // (n_folds + 1)
    return (
        dates[len(dates) - n_folds * period_length :: period_length]
        if period_length
        else []
    )


def assign_period(time_col: str, start_dates: Sequence[date]) -> Column:
    """Return the period that ``time_col`` falls into, given ``start_dates`` from ``get_test_period_starts``."""
    return sum(((col(time_col) >= start).cast("int") for start in start_dates), lit(0))


def build_training_sets(
    df: DataFrame, last_fold: int, period_col: str = "period"
) -> DataFrame:
    """Explode each row into one copy per ``fold`` that trains on it, up to and including ``last_fold``."""
    training_folds = sequence(col(period_col) + 1, lit(last_fold))
    return df.filter(col(period_col) < last_fold).withColumn(
        "fold", explode(training_folds)
    )


def held_out(df: DataFrame) -> DataFrame:
    """Return the test rows, each with the ``fold`` in which it is held out."""
    return df.filter(col("period") > 0).withColumn("fold", col("period"))


def describe_folds(df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Return the date ranges and row counts of each fold's training and test sets. Requires a ``period`` column."""
    periods_df = df.groupBy(*series.keys, col("period").alias("fold")).agg(
        F.min(series.order).alias("test_start"),
        F.max(series.order).alias("test_end"),
        count("*").alias("test_rows"),
    )
    train_window = Series(series.keys, "fold").earlier
    return periods_df.select(
        *series.keys,
        "fold",
        F.min("test_start").over(train_window).alias("train_start"),
        F.max("test_end").over(train_window).alias("train_end"),
        "test_start",
        "test_end",
        F.sum("test_rows").over(train_window).alias("train_rows"),
        "test_rows",
    ).filter(col("train_rows").isNotNull())


def compute_class_weights(
    df: DataFrame, series: Series = BY_SYMBOL, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute a balanced ``weight`` per training set and class, so every class present has the same total weight."""
    period_counts_df = df.groupBy(*series.keys, "period", "target").count()
    grouped = build_training_sets(period_counts_df, n_folds).groupBy(
        *series.keys, "fold", "target"
    )
    fold_window = series.split_by("fold").whole
    weight = F.sum("n_rows").over(fold_window) / (
        col("n_rows") * count("*").over(fold_window)
    )
    return grouped.agg(F.sum("count").alias("n_rows")).withColumn("weight", weight)
