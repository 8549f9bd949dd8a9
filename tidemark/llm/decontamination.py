"""Benchmark decontamination: find documents that contain an exact or approximate match of a test item passage.

Matching ignores case, punctuation and whitespace. The benchmark is indexed in size-bounded blocks, and the documents
are scanned in place once per block, so the corpus is never shuffled and no passage can become a hot key.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, size

from tidemark.llm.frames import add_block_matches, collect_in_blocks, temp_column_name
from tidemark.llm.qgrams import BenchmarkIndex, MatchTolerance
from tidemark.llm.texts import cache_per_worker, batch_slices, worker_text

_BATCH_BYTES = 1 << 20


def add_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 4_000_000,
    name: str = "matches",
) -> DataFrame:
    """Add an array column ``name`` holding each row's matches against ``benchmark(item_id, text)``.

    Each match has the ``item_id``, its ``start`` and exclusive ``end`` as code point offsets into the text, and the
    edit distance of its closest window as ``edits``. Items without text never match, and items are deduplicated.
    """
    spark = docs.sparkSession

    def match_block(block: pa.Table) -> Column:
        get_index = cache_per_worker(
            spark, partial(BenchmarkIndex, tolerance=tolerance), block
        )

        @arrow_udf(
            "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
        )
        def find_matches(texts: pa.Array) -> pa.Array:
            batches = batch_slices(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
            return pa.concat_arrays(
                [get_index().find(texts[batch].to_pylist()) for batch in batches]
            )

        return find_matches(worker_text(spark))

    items = benchmark.select(
        col("item_id").cast("long"), worker_text(spark).alias("text")
    ).distinct()
    return add_block_matches(
        docs,
        name,
        collect_in_blocks(items, length("text") + tolerance.max_edits + 1, block_chars),
        match_block,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop documents that match any benchmark item."""
    temp_col = temp_column_name("matches")
    return (
        add_benchmark_matches(docs, benchmark, tolerance, name=temp_col)
        .filter(size(temp_col) == 0)
        .drop(temp_col)
    )
