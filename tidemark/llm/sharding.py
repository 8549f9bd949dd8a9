"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored as ``log(u) / weight``, where ``u`` is derived from a hash of the row's key and
the child's name, and the highest-scoring child is selected (Weil et al., "CRUSH", 2006; Schindelhauer and Schomaker,
"Weighted distributed hash tables", 2005). A child is selected in proportion to its weight, and its score is
independent of its siblings. A layout change therefore only moves rows into or out of subtrees whose weight changed.
Adding a shard in a new region moves rows only to that shard; adding one to an existing region also moves rows to that
region's other shards.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tidemark.llm.frames import add_cumulative_offset, temp_column_name
from tidemark.session import get_parallelism

_PLACEMENT_DDL = "struct<region: string, rack: string, shard: int>"
_LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the hierarchy. The weight of a rack or region is the sum of its shard weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def uniform_layout(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Return equally weighted shards 0 to ``n_shards - 1``, filling racks and regions sequentially."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(f"region-{n // shards_per_region}", f"rack-{n // shards_per_rack}", n)
        for n in range(n_shards)
    ]


def place(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return a struct of each key's ``region``, ``rack`` and ``shard``. Null is treated like any other key."""
    if (
        not layout
        or len({leaf.shard for leaf in layout}) < len(layout)
        or not all(leaf.weight > 0 for leaf in layout)
    ):
        raise ValueError(
            "A layout needs at least one shard, distinct shard numbers and positive weights."
        )

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 11) + 1) / 2.0**53
        return struct(
            (log(uniform) / child["weight"]).alias("draw"),
            child["below"].alias("below"),
        )

    schema = _PLACEMENT_DDL
    for _ in _LEVELS:
        schema = f"array<struct<name: string, weight: double, below: {schema}>>"
    node = from_json(lit(json.dumps(_build_subtree(sorted(layout), _LEVELS))), schema)
    for _ in _LEVELS:
        node = array_max(transform(node, score_child))["below"]
    return node


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: Column | str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous row index within each shard.

    Rows with the same key go to the same shard. Slots are ordered by a hash of ``doc_id``, which randomises each
    shard for training and lets tasks number its rows in parallel, even when a hot key skews its size. Duplicate ids
    get adjacent slots.
    """
    placement_col = temp_column_name("place")
    docs = docs.withColumn(placement_col, place(key, layout))
    docs = docs.withColumns(
        {level: col(placement_col)[level] for level in _LEVELS}
    ).drop(placement_col)

    sort_key = xxhash64("doc_id")
    bucket = shiftright(sort_key, 64 - get_parallelism(docs.sparkSession).bit_length())
    return add_cumulative_offset(
        docs, "slot", lit(1), bucket, [sort_key, "doc_id"], groups=["shard"]
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new partitioned Parquet dataset. A shard's file names sort in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        *_LEVELS, "slot"
    )
    sorted_docs.write.partitionBy(*_LEVELS).parquet(path)


def _build_subtree(leaves: list[Shard], levels: Sequence[str]) -> list[dict] | dict:
    if not levels:
        return leaves[0]._asdict()
    children = {
        name: list(members) for name, members in groupby(leaves, attrgetter(levels[0]))
    }
    return [
        {
            "name": f"{levels[0]} {name}",
            "weight": sum(leaf.weight for leaf in child_leaves),
            "below": _build_subtree(child_leaves, levels[1:]),
        }
        for name, child_leaves in children.items()
    ]
