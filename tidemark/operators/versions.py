"""Deduplicate feeds that contain duplicates and corrections to one row per series and timestamp.

Deduplication uses aggregates rather than ranking windows: with map-side partial aggregation, even a heavily
duplicated bar is shuffled only once per task, and unused columns are pruned from the scan.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by

from tidemark.functions.series import BY_SYMBOL, Series

_ROWS_PER_RANGE = 250_000


def get_latest_versions(
    df: DataFrame, version_col: str, series: Series = BY_SYMBOL
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per row key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, series, lambda name: max_by(name, version_col))


def get_earliest_versions(
    df: DataFrame, version_col: str, series: Series = BY_SYMBOL
) -> DataFrame:
    """Keep the row with the lowest ``version_col`` per row key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, series, lambda name: min_by(name, version_col))


def repartition_by_time_range(df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Range-partition by time, scaling the partition count with the row count. Scans ``df`` three times.

    A single shuffle then serves both deduplication and writing a time-partitioned table. The trade-off is that all
    versions of a row go to the same task; a high-volume series is still spread across partitions like any other.
    """
    n_partitions = max(
        math.ceil(df.count() / _ROWS_PER_RANGE),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(n_partitions, series.order, *series.keys)


def _deduplicate_by_key(
    df: DataFrame, series: Series, agg_func: Callable[[str], Column]
) -> DataFrame:
    columns = df.columns
    agg_exprs = [
        agg_func(name).alias(name) for name in columns if name not in series.row_key
    ]
    return df.groupBy(*series.row_key).agg(*agg_exprs).select(*columns)
