"""Manage the shared folder used for intermediate tables and as the default output location."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.sources.folders import Folder
from tidemark.sources.tables import read_written_table

_cleanup_callbacks: ContextVar[list[Callable] | None] = ContextVar(
    "intermediate_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path in the shared folder."""
    return out_dir or _generate_unique_path(spark, name)


def new_intermediate_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder for intermediate data and register it for cleanup."""
    path = _generate_unique_path(spark, name)
    _register_cleanup(Folder(spark, path).remove)
    return path


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed once and survive executor loss."""
    path = new_intermediate_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return read_written_table(rows, path)


def keep(rows: DataFrame) -> DataFrame:
    """Eagerly cache ``rows`` on the executors until the intermediate tables are dropped.

    Unlike a written table, the cache preserves partitioning and sort order, so a per-series model can be joined
    without shuffling the cached rows.
    """
    # Identical plans share a cache entry. This unique no-op filter stops jobs from unpersisting each other's data.
    rows = rows.filter(lit(uuid.uuid4().hex).isNotNull()).persist()
    _register_cleanup(rows.unpersist)
    # Downstream plans only see a cache's partitioning once it has been materialized.
    rows.count()
    return rows


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Unlike writing a table, this preserves partitioning."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def dropping_intermediates() -> Iterator[None]:
    """On exit, clean up only the intermediate folders and cached DataFrames created inside the block.

    Can also be used as a decorator on functions whose result does not read from those folders.
    """
    callbacks: list[Callable] = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for callback in reversed(callbacks):
            callback()


def _register_cleanup(callback: Callable) -> None:
    if (callbacks := _cleanup_callbacks.get()) is not None:
        callbacks.append(callback)


def _generate_unique_path(spark: SparkSession, name: str) -> str:
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
