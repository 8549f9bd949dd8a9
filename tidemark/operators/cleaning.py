"""Validation, deduplication and price adjustment of raw provider bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    nullif,
    try_divide,
    when,
)

from tidemark.columns import BAR_KEY, BAR_VALUES, RAW_BAR_VALUES, require_columns
from tidemark.functions.scalars import all_finite, clamp
from tidemark.operators.versions import get_latest_versions


def is_valid_bar() -> Column:
    """Check that a raw bar's values are all finite and its close is non-zero, as the adjustment factor requires."""
    return all_finite(*RAW_BAR_VALUES) & (col("close") != 0)


def adjust_prices(bars_df: DataFrame) -> DataFrame:
    """Adjust prices for splits and dividends, and clamp the close to the day's low-high range.

    Invalid bars get a null close. If ``adj_close`` is absent, prices are assumed to be adjusted already. The range
    check uses raw prices, so floating-point error from scaling never changes a close that equals the high or low.
    """
    require_columns(bars_df, BAR_VALUES, "The bar table")
    if "adj_close" not in bars_df.columns:
        bars_df = bars_df.withColumn("adj_close", col("close"))

    close = col("close")
    high = col("high")
    low = col("low")
    factor = try_divide("adj_close", close)
    clamped_close = (
        when(close > high, high * factor)
        .when(close < low, low * factor)
        .otherwise(col("adj_close"))
    )
    adjusted_prices = {name: col(name) * factor for name in ("open", "high", "low")}
    return bars_df.withColumns(
        {**adjusted_prices, "close": when(is_valid_bar(), clamped_close)}
    ).drop("adj_close")


def clean_raw_bars(bars_df: DataFrame) -> DataFrame:
    """Adjust prices and drop invalid bars."""
    return adjust_prices(bars_df).filter(col("close").isNotNull())


def get_latest_adjusted_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Return the latest adjusted bar per symbol and day, with a null close if that version is invalid.

    Prices are adjusted before deduplication, so a job that needs only the close shuffles one value per bar, not six.
    """
    return get_latest_versions(adjust_prices(raw_bars_df), "fetched_at").select(
        *BAR_KEY, *BAR_VALUES
    )


def deduplicate_and_clean_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Return the latest adjusted bar per symbol and day, dropping the bar if its latest version is invalid."""
    return get_latest_adjusted_bars(raw_bars_df).filter(col("close").isNotNull())


def find_quality_issues(bars_df: DataFrame) -> DataFrame:
    """Return the raw bars that cleaning drops or clamps, with ``issue``, ``missing_columns`` and ``dropped``."""
    close = col("close")
    issue = (
        when(~all_finite(*RAW_BAR_VALUES), "missing_value")
        .when(close == 0, "zero_close")
        .when(close > col("high"), "close_above_high")
        .when(close < col("low"), "close_below_low")
    )
    missing_cols = concat_ws(
        ",", *(when(~all_finite(name), name) for name in RAW_BAR_VALUES)
    )
    issue_exprs = {
        "issue": issue,
        "missing_columns": nullif(missing_cols, lit("")),
        "dropped": ~is_valid_bar(),
    }
    return bars_df.withColumns(issue_exprs).filter(col("issue").isNotNull())


def filter_bars(
    bars_df: DataFrame,
    start: date | None,
    end: date | None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Filter bars by ``symbols``, ``start`` (inclusive) and ``end`` (exclusive). Pass None to skip a filter."""
    if start is not None:
        bars_df = bars_df.filter(col("ts") >= start)
    if end is not None:
        bars_df = bars_df.filter(col("ts") < end)
    return (
        bars_df
        if symbols is None
        else bars_df.filter(col("symbol").isin(list(symbols)))
    )


def aggregate_to_daily(bars_df: DataFrame) -> DataFrame:
    """Aggregate intraday bars to daily bars with an ``n_bars`` count. The input must be deduplicated and complete."""
    daily_df = bars_df.groupBy("symbol", col("ts").cast("date").alias("day")).agg(
        min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        clamp(max_by("close", "ts"), F.min("low"), F.max("high")).alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_bars"),
    )
    return daily_df.withColumnRenamed("day", "ts")
