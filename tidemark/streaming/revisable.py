"""Streams that upsert late-arriving rows and corrections into stored tables, with no limit on lateness.

A watermark could never evict state here, so state lives in a partitioned table rather than Spark's state store:
each micro-batch reads and rewrites only the affected partitions. Applying a batch is idempotent.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.streaming import DataStreamWriter

from tidemark.columns import BAR_KEY, BAR_VALUES
from tidemark.functions.scalars import all_finite
from tidemark.functions.series import BY_BOOK
from tidemark.operators.cleaning import adjust_prices, aggregate_to_daily
from tidemark.operators.performance import equity_status
from tidemark.operators.versions import repartition_by_time_range, get_latest_versions
from tidemark.plans.inputs import get_latest_book_entries
from tidemark.sources.store import BY_DAY, BY_MONTH, Store
from tidemark.sources.workspace import dropping_intermediates, materialize
from tidemark.streaming.feeds import for_each_batch


def maintain_clean_bars(raw_bars: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert cleaned daily bars into ``folder``. Read them with ``read_clean_bars``.

    A bar whose latest version is invalid is kept as a tombstone with a null close, so that an older version
    arriving out of order cannot restore it.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store = Store(batch_df.sparkSession, f"{folder}/bars", BY_MONTH)
        store.merge(
            adjust_prices(batch_df),
            lambda df: get_latest_versions(repartition_by_time_range(df), "fetched_at"),
            as_laid=True,
        )

    return for_each_batch(raw_bars, process_batch, folder)


def read_clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, f"{folder}/bars").read().filter(col("close").isNotNull())


def maintain_daily_rollup(intraday_bars: DataFrame, folder: str) -> DataStreamWriter:
    """Incrementally aggregate intraday bars into daily bars in ``folder``. Read them with ``read_daily_rollup``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        intraday_store, daily_store = (
            Store(batch_df.sparkSession, f"{folder}/{name}", BY_DAY)
            for name in ("received", "days")
        )
        valid_bars = batch_df.filter(all_finite(*BAR_VALUES)).select(
            *BAR_KEY, *BAR_VALUES
        )
        affected_partitions = intraday_store.commit(
            valid_bars.dropDuplicates(list(BAR_KEY))
        )
        daily_store.commit(
            aggregate_to_daily(
                intraday_store.read(affected_partitions).dropDuplicates(list(BAR_KEY))
            ),
            replacing=affected_partitions,
        )

    return for_each_batch(intraday_bars, process_batch, folder)


def read_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, f"{folder}/days").read()


def maintain_book_status(entries: DataFrame, folder: str) -> DataStreamWriter:
    """Incrementally update each book's equity and drawdown in ``folder``. Read them with ``read_book_status``.

    A month-end snapshot is stored for every book, so a batch recomputes a book only from its earliest affected
    month and does not read entries from earlier months.
    """

    @dropping_intermediates()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        month = expr(BY_MONTH)
        entry_store = Store(spark, f"{folder}/entries", BY_MONTH)
        month_end_store, status_store = (
            Store(spark, f"{folder}/{name}") for name in ("month_ends", "status")
        )

        affected_partitions = entry_store.commit(get_latest_book_entries(batch_df))
        changed_books = batch_df.groupBy("book_id").agg(F.min(month).alias("_since"))
        recent_entries = entry_store.read(
            range(min(affected_partitions, default=sys.maxsize), sys.maxsize)
        ).join(changed_books, "book_id")
        daily_entries = get_latest_book_entries(
            recent_entries.filter(month >= col("_since"))
        ).drop("_since", "booked_at")
        initial_state = None
        if month_end_store.exists:
            initial_state = _get_latest_rows(
                month_end_store.read()
                .join(changed_books, "book_id")
                .filter(month < col("_since")),
                "book_id",
            )

        states = equity_status(daily_entries, BY_BOOK, initial_state).withColumn(
            "month", month
        )
        states = materialize(_get_latest_rows(states, "book_id", "month"), "month_ends")
        month_end_store.commit(states, retiring=states.select("book_id", "month"))
        status_columns = (
            "n_days",
            col("ts").alias("last_ts"),
            "equity",
            "peak",
            "drawdown",
            "max_drawdown",
        )
        status_store.commit(
            _get_latest_rows(states, "book_id").select("book_id", *status_columns),
            retiring=changed_books.select("book_id"),
        )

    return for_each_batch(entries, process_batch, folder)


def read_book_status(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, f"{folder}/status").read()


def _get_latest_rows(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(max_by(name, "ts").alias(name) for name in df.drop(*keys).columns)
    )
