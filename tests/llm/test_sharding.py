from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_extra_columns, documents
from tidemark.llm.sharding import (
    Shard,
    assign_shards,
    uniform_layout,
    place,
    write_shards,
)


def collect_shard_assignments(spark, *layouts) -> list:
    return (
        spark.range(24_000)
        .select(*(place("id", layout) for layout in layouts))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard("east", "a", 0, 1),
        Shard("east", "a", 1, 3),
        Shard("east", "b", 2, 2),
        Shard("west", "a", 3, 6),
    ]
    sizes = Counter(
        assignment.shard for (assignment,) in collect_shard_assignments(spark, layout)
    )
    assert [sizes[leaf.shard] for leaf in layout] == pytest.approx(
        [2000, 6000, 4000, 12_000], rel=0.06
    )


def test_adding_region_only_moves_rows_to_new_region(spark):
    target_shards = [
        new.shard
        for old, new in collect_shard_assignments(
            spark, uniform_layout(24), uniform_layout(25)
        )
        if old != new
    ]
    assert set(target_shards) == {24} and len(target_shards) == pytest.approx(
        24_000 / 25, rel=0.1
    )


def test_rows_move_only_where_weights_change(spark):
    layout = uniform_layout(24)
    upweighted_layout = [layout[0]._replace(weight=3), *layout[1:]]
    rebalanced_layout = [
        layout[0]._replace(weight=1.5),
        layout[1]._replace(weight=0.5),
        *layout[2:],
    ]
    assignments = collect_shard_assignments(
        spark, layout, upweighted_layout, rebalanced_layout
    )
    for old, upweighted, _ in assignments:
        changed_levels = [
            after for before, after in zip(old, upweighted) if before != after
        ]
        assert changed_levels[:1] in ([], ["region-0"], ["rack-0"], [0])
    assert {(old.rack, new.rack) for old, _, new in assignments if old != new} == {
        ("rack-0", "rack-0")
    }


def test_slots_are_contiguous_with_skewed_null_and_duplicate_keys(spark, tmp_path):
    rows = [(i // 2, "hot" if i % 3 else str(i)) for i in range(600)] + [
        (None, None)
    ] * 3
    docs = with_extra_columns(documents(spark, rows), "shard", "SLOT", "bucket")
    sharded_df = assign_shards(docs, uniform_layout(5), key="text")
    result = sharded_df.toPandas()
    assert len(result) == len(rows) and set(result["bucket"]) == set(result["a.b"]) == {
        "mine"
    }
    assert result.groupby("text", dropna=False)["shard"].nunique().max() == 1

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in result["shard"].value_counts().items():
        files = sorted(tmp_path.glob(f"shards/*/*/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


def test_slots_are_independent_of_shuffle_partition_count(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    default_df, other_df = (
        assign_shards(session.range(500).toDF("doc_id"), uniform_layout(3))
        for session in (spark, other_session)
    )
    assert sorted(default_df.collect()) == sorted(other_df.collect())


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "a", 0, 0)], [Shard("a", "a", 0), Shard("b", "b", 0)]]
)
def test_rejects_invalid_layouts(layout):
    with pytest.raises(ValueError, match="layout"):
        place("doc_id", layout)
