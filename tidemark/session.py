"""Spark session configuration and execution utilities."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 6


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. The tuning does not affect results."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the call site of every column expression doubles the time it takes to build wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The feature plan alone fills the default codegen cache, and with artifact isolation each stream would
        # recompile the generated classes.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("tidemark").config(
        map=defaults | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for wide stages: the greater of the shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count ahead of compute-intensive work.

    Adaptive query execution coalesces partitions by size, which would limit such work to a few cores.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool to keep cores busy during short or low-parallelism stages."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each action gets its own copy of the caller's context, job group and other thread-local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = 10_000
) -> list[Row]:
    """Collect a small DataFrame, such as manually defined models. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows} rows; pass it in several parts."
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that later reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(column_values), struct_type)
