"""Utilities for passing text to Python workers in small Arrow batches, plus shared worker-side array helpers."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

Built = TypeVar("Built")

WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def worker_text(spark: SparkSession) -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, as Python workers require.

    Also caps the session's Arrow batch size at 4 MB unless a limit is already set. Worker memory scales with batch
    size, and Spark's default is tuned for narrow rows. The limit does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    return make_valid_utf8(coalesce("text", lit("")))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily evaluates ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch. Text i consists of ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of each text's words."""
        return concatenate_runs(per_word.take(self.index), self.offsets)


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace, consistent with the ``WORD`` pattern."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def concatenate_runs(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(ends - starts)
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def batch_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Slice items into consecutive batches. A batch may exceed ``target_size`` by less than its last item's size."""
    batch_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [slice(start, end) for start, end in pairwise([*batch_starts, len(sizes)])]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique``, which hashes integers first."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
