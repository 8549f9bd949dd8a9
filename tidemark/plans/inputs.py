"""Loaders that deduplicate the input tables and apply corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, get, last, lit, nullif

from tidemark.columns import BAR_KEY, NON_CLOSE_PRICES, REGIME_NAMES
from tidemark.functions.scalars import finite_or_null, log_ratio
from tidemark.functions.series import BY_BOOK, BY_SYMBOL
from tidemark.operators.cleaning import deduplicate_and_clean_bars
from tidemark.operators.features import build_feature_table
from tidemark.operators.versions import get_latest_versions
from tidemark.session import repartition_by_keys
from tidemark.sources.tables import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one cleaned, adjusted bar per symbol and day."""
    return deduplicate_and_clean_bars(read_table(spark, data_dir, "daily_bars"))


def load_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feature rows with all indicators, keeping ``close`` as the only price column."""
    return build_feature_table(
        daily_bars(spark, data_dir).drop(*NON_CLOSE_PRICES), in_arrays=True
    )


def load_desk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the research desk's latest signal per symbol and day."""
    return get_latest_versions(
        read_table(spark, data_dir, "signals"), "issued_at"
    ).drop("issued_at")


def load_bars_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned bars and left join the desk's signals on symbol and day.

    Deduplication partitions both tables by the join key, so joining before any window avoids an extra shuffle.
    """
    return daily_bars(spark, data_dir).join(
        load_desk_signals(spark, data_dir), list(BAR_KEY), "left"
    )


def load_signals_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all desk signals with ``return_1d`` from the matching cleaned bar, or null if there is none."""
    signals = load_desk_signals(spark, data_dir)
    joined = signals.withColumn("_called", lit(True)).join(
        daily_bars(spark, data_dir), list(BAR_KEY), "full"
    )
    previous_close = last("close", ignorenulls=True).over(BY_SYMBOL.earlier)
    joined = repartition_by_keys(joined, "symbol").withColumn(
        "return_1d", log_ratio("close", previous_close)
    )
    return joined.filter("_called").select(*signals.columns, "return_1d")


def load_features_with_regimes(
    spark: SparkSession, data_dir: str, for_models: bool = False
) -> DataFrame:
    """Load feature rows for symbols the desk has labelled. Labels outside ``REGIME_NAMES`` become null.

    If ``for_models`` is true, features are built as in ``load_model_features``.
    """
    # Encode labels as integers so deduplication uses hash aggregation; strings would force a sort of all rows.
    regime_names = lit(list(REGIME_NAMES))
    label_index = nullif(
        array_position(regime_names, col("regime_label")), lit(0)
    ).cast("int")
    signals = read_table(spark, data_dir, "signals").select(
        *BAR_KEY, "issued_at", label_index.alias("regime_label")
    )
    labels = get_latest_versions(signals, "issued_at").drop("issued_at")
    bars = daily_bars(spark, data_dir).join(
        labels.hint("shuffle_hash"), list(BAR_KEY), "left"
    )
    bars = repartition_by_keys(bars, "symbol").withColumn(
        "_labels", count("regime_label").over(BY_SYMBOL.entire)
    )
    bars = bars.filter(col("_labels") > 0).drop("_labels")
    features = (
        build_feature_table(bars.drop(*NON_CLOSE_PRICES), in_arrays=True)
        if for_models
        else build_feature_table(bars)
    )
    return features.withColumn(
        "regime_label", get(regime_names, col("regime_label") - 1)
    )


def load_book_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest entry per trading book and day."""
    return get_latest_book_entries(read_table(spark, data_dir, "book_entries"))


def get_latest_book_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per book and day, replacing non-finite values with null."""
    cleaned_columns = {
        name: finite_or_null(name) for name in ("position", "returns", "trade_cost")
    }
    return get_latest_versions(entries, "booked_at", BY_BOOK).withColumns(
        cleaned_columns
    )
