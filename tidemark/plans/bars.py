"""Jobs that clean the provider's daily bars and report on data quality and dropped rows."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tidemark.columns import BAR_KEY
from tidemark.operators.cleaning import get_latest_adjusted_bars, find_quality_issues
from tidemark.operators.features import add_features, is_complete_feature_row
from tidemark.operators.versions import get_latest_versions
from tidemark.plans import inputs
from tidemark.sources.tables import read_table, write_table
from tidemark.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def clean_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``clean_bars`` table: one complete bar per symbol and day, adjusted for splits and dividends."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    if raw_bars.isEmpty():
        raise ValueError(f"There are no daily bars to clean in {data_dir}.")

    observation = Observation()
    is_valid = col("close").isNotNull()
    # Observe in the final stage so that the count stays correct when earlier stages are retried or are empty.
    latest_bars = (
        get_latest_adjusted_bars(raw_bars)
        .repartition("symbol")
        .observe(observation, count_if(~is_valid).alias("dropped"))
    )
    valid_bars = latest_bars.filter(is_valid).sortWithinPartitions(*BAR_KEY)
    table = write_table(
        valid_bars, f"{resolve_output_folder(spark, out_dir, 'bars')}/clean_bars"
    )
    log.info("Dropped %s unusable bars.", observation.get.get("dropped"))
    return table


def audit_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the latest bar versions that cleaning drops or clamps, and write the dropped ones to ``quarantine``."""
    folder = resolve_output_folder(spark, out_dir, "audit")
    latest_bars = get_latest_versions(
        read_table(spark, data_dir, "daily_bars"), "fetched_at"
    )
    issues = write_table(find_quality_issues(latest_bars), f"{folder}/issues")
    write_table(issues.filter("dropped").drop("dropped"), f"{folder}/quarantine")
    return issues.select(*BAR_KEY, "fetched_at", "issue", "missing_columns", "dropped")


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows, cleaned rows and complete feature rows for each symbol."""
    daily_counts = read_table(spark, data_dir, "daily_bars").groupBy(*BAR_KEY).count()
    raw_counts = daily_counts.groupBy("symbol").agg(
        F.sum("count").alias("n_delivered"), count("*").alias("n_dates")
    )
    clean_stats = (
        add_features(inputs.daily_bars(spark, data_dir))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_clean"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(is_complete_feature_row()).alias("n_features"),
        )
    )
    return (
        raw_counts.join(clean_stats, "symbol", "left")
        .fillna(0, ["n_clean", "n_features"])
        .select(
            "symbol",
            "n_delivered",
            "n_dates",
            "n_clean",
            (col("n_dates") - col("n_clean")).alias("n_dropped"),
            "first_ts",
            "last_ts",
            "n_features",
            (col("n_clean") - col("n_features")).alias("n_without_features"),
        )
    )
