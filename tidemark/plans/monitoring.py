"""Approximate market-wide data profiling. Mergeable sketches avoid sorting or collecting entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    xxhash64,
    year,
)

from tidemark.columns import BAR_KEY, INDICATORS, REGIME_NAMES
from tidemark.functions.series import BY_SYMBOL
from tidemark.operators import indicators
from tidemark.operators.features import build_feature_table
from tidemark.plans import inputs
from tidemark.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly row counts and approximate distinct symbol and bar counts for the raw feed."""

    def estimate_distinct_count(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS))

    return (
        read_table(spark, data_dir, "daily_bars")
        .groupBy(trunc("ts", "month").alias("month_start"))
        .agg(
            count("*").alias("n_delivered"),
            estimate_distinct_count("symbol").alias("approx_symbols"),
            estimate_distinct_count(*BAR_KEY).alias("approx_bars"),
        )
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate yearly quantiles of each indicator to detect drift and outliers. Rank error is at most 0.1%."""
    by_year = build_feature_table(inputs.daily_bars(spark, data_dir)).groupBy(
        year("ts").alias("calendar_year")
    )
    profiles = by_year.agg(
        count("*").alias("n_rows"),
        *(_approx_quantiles(name, percents, 1_000) for name in INDICATORS),
    )
    by_feature = profiles.unpivot(
        ["calendar_year", "n_rows"], list(INDICATORS), "feature", "quantiles"
    )
    estimates = by_feature.select("*", explode("quantiles").alias("pct", "estimate"))
    return estimates.select("calendar_year", "feature", "pct", "n_rows", "estimate")


def approx_regime_return_tails(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate tail quantiles of next-day returns per regime label. Rank error is at most 0.02%."""
    forward_returns = indicators.add(
        inputs.load_bars_with_signals(spark, data_dir),
        BY_SYMBOL,
        indicators.ForwardTarget(horizon=1),
    )
    quantiles = (
        forward_returns.filter(
            col("target_return").isNotNull() & col("regime_label").isin(*REGIME_NAMES)
        )
        .groupBy("regime_label")
        .agg(
            count("*").alias("n_rows"),
            _approx_quantiles("target_return", percents, 5_000),
        )
    )
    estimates = quantiles.select("*", explode("target_return").alias("pct", "estimate"))
    return estimates.select("regime_label", "pct", "n_rows", "estimate")


def _approx_quantiles(
    column_name: str, percents: Sequence[int], accuracy: int
) -> Column:
    """Build an aggregate mapping ``percents`` to approximate percentiles, with rank error at most ``1 / accuracy``."""
    estimates = percentile_approx(
        column_name, [percent / 100 for percent in percents], accuracy
    )
    return map_from_arrays(lit(list(percents)), estimates).alias(column_name)
