"""DataFrame utilities shared by the corpus operators. All collected or broadcast data is size-checked."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    col,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tidemark.session import get_parallelism
from tidemark.sources.workspace import materialize


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``max_rows`` rows; larger ones use a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to rows whose join key may be skewed.

    Spark only splits a skewed key across tasks if both sides are shuffled for the join itself, so this discards the
    aggregate's existing partitioning.
    """
    return agg_df.coalesce(get_parallelism(agg_df.sparkSession))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for at most ``max_examples`` labelled documents.

    Sampling takes the ids with the smallest hashes, so it is independent of partitioning. Labels other than 0 and 1
    are ignored, and conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(label_col) == 1).alias("label")
    )
    sample = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples), "sample"
    )
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def find_frequency_cutoff(counts: DataFrame, max_rows: int) -> int:
    """Return the smallest cutoff such that at most ``max_rows`` rows have a ``count`` above it.

    Only distinct counts are collected to the driver; their number is below the square root of twice their sum.
    """
    cumulative_rows = 0
    for count, n_rows in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return count
    return 0


def add_cumulative_offset(
    df: DataFrame,
    output_col: str,
    size: Column,
    bucket: Column,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``size`` over all preceding rows in the group, ordered by ``bucket`` and then ``order_by``.

    Each window partition holds one bucket of a group; only the per-bucket totals are brought into a single partition.
    """
    bucket_col = temp_column_name("bucket")
    base_col = temp_column_name("base")
    keys = [*groups, bucket_col]
    df = df.withColumn(bucket_col, bucket)

    totals = df.groupBy(*keys).agg(F.sum(size).alias(base_col))
    base_offsets = totals.withColumn(
        base_col,
        F.sum(base_col).over(Window.partitionBy(*groups).orderBy(bucket_col))
        - col(base_col),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col(base_col) + F.sum(size).over(running_window) - size
    return (
        df.join(base_offsets, keys)
        .withColumn(output_col, offset)
        .drop(bucket_col, base_col)
    )


def collect_in_blocks(
    df: DataFrame, size: Column, max_size: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Collect distinct rows as one or more Arrow blocks, each a single row or of total ``size`` up to ``max_size``."""
    n_rows, total_size = df.agg(F.count("*"), F.sum(size)).first()
    if n_rows <= 1 or total_size <= max_size:
        yield df.toArrow()
        return
    n_partitions = math.ceil(total_size / max_size)
    for partition_id in range(n_partitions):
        partition_df = df.filter(
            pmod(xxhash64(lit(depth), "*"), n_partitions) == partition_id
        )
        yield from collect_in_blocks(partition_df, size, max_size, depth + 1)


def add_block_matches(
    docs: DataFrame,
    output_col: str,
    blocks: Iterable[pa.Table],
    find_matches: Callable[[pa.Table], Column],
) -> DataFrame:
    """Add a column with the sorted union of the arrays returned by ``find_matches`` for each block.

    Each block is matched in a separate pass over the documents, so a worker holds only one block at a time.
    """
    for block_index, block in enumerate(blocks):
        if block_index:
            docs = materialize(docs, "finds").withColumn(
                output_col, array_union(output_col, find_matches(block))
            )
        else:
            docs = docs.withColumn(output_col, find_matches(block))
    return docs.withColumn(output_col, sort_array(output_col))
