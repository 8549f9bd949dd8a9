"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

1. Hash all shingles with a single hash function and use each document's k smallest hashes as its sketch. Identical
   shingle sets are deduplicated up front.
2. Build an inverted index keyed on pairs of each sketch's rarest values. Similar documents share most of their sketch,
   so they share a key. Indexing only rare values excludes common phrases and boilerplate. Single values are not
   selective enough: in a large corpus even a document's rarest phrases occur in thousands of unrelated documents.
3. Group posting lists into blocks by their most representative member, the hub. Keep a member only if the sketch of
   its union with another member gives a high enough similarity estimate.
4. Verify blocks on full shingle sets in tiles of bounded size. A tile emits one edge per document, not all pairs.

A block too large for one tile is partitioned, with the hub replicated to every partition. This links a true duplicate
cluster in linear time. Only members not connected to the hub are then compared with all other partitions.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.components import connected_components
from tidemark.llm.frames import broadcast_if_small, prepare_for_skew_join
from tidemark.llm.shingles import (
    has_candidate_match,
    cluster_by_jaccard,
    blocking_keys,
    shingle_sets,
    sketch_sets,
)
from tidemark.llm.texts import worker_text
from tidemark.session import repartition_by_keys
from tidemark.sources.tables import write_table
from tidemark.sources.workspace import (
    dropping_intermediates,
    new_intermediate_path,
    materialize,
)

_SHINGLES_PER_WEIGHT_UNIT = 1000
# Blocks with up to this many sketches are compared pairwise; a matrix product is cheaper for larger ones.
_SMALL_BLOCK_SIZE = 24
_TILE_KEY = ("hub", "row", "column")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    ``miss_rate`` bounds the sketches' false negative probability for a pair exactly at the threshold. ``tile_size``
    is the number of typical-length documents per block partition; it does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6
    tile_size: int = 400

    def __post_init__(self):
        if (
            min(self.shingle_words, self.sketch_size, self.tile_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and percent must lie between 1 and 100."
            )

    def required_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum number of union sketch values that a set of this size shares with a near-duplicate.

        For small sets the whole union fits in one sketch, so the bound is guaranteed rather than probabilistic.
        """
        k = self.sketch_size
        threshold = self.percent / 100
        binomial_cdf = accumulate(
            math.comb(k, hits) * threshold**hits * (1 - threshold) ** (k - hits)
            for hits in range(k)
        )
        probabilistic_bound = sum(
            probability <= self.miss_rate for probability in binomial_cdf
        )
        max_unshared = floor(n_shingles * (100 - self.percent) / self.percent)
        min_shared = ceil(n_shingles * self.percent / 100)
        return least(
            min_shared, greatest(k - max_unshared, lit(max(probabilistic_bound, 1)))
        ).cast("int")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    Documents with no words and rows with a null id are never linked; the latter are kept with a null component.
    Rows with the same id are treated as copies of one document and share its component.
    """
    docs = docs.select("doc_id", worker_text(docs.sparkSession).alias("text"))
    result_path = new_intermediate_path(docs.sparkSession, "near-duplicates")
    with dropping_intermediates():
        sketches = materialize(_sketch_documents(docs, similarity), "sketches")
        distinct_sets = materialize(
            _deduplicate_shingle_sets(sketches), "distinct-sets"
        )
        candidates = materialize(_candidates(distinct_sets, similarity), "candidates")
        members = _merge_blocks(
            _filter_by_sketch_overlap(
                _build_candidate_blocks(candidates), candidates, similarity
            ),
            similarity,
        )
        components = connected_components(_verified_links(members, docs, similarity))

        set_components = distinct_sets.join(
            components, distinct_sets["doc_id"] == components["node"], "left"
        )
        set_components = set_components.select(
            "fingerprint", coalesce("component", "doc_id").alias("component")
        )
        row_components = sketches.join(set_components, "fingerprint")
        duplicates = (
            row_components.groupBy("doc_id")
            .agg(F.min("component").alias("component"))
            .filter("component < doc_id")
        )
        result = sketches.join(duplicates, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
            col("component").isNull().alias("kept"),
        )
        return write_table(result, result_path)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row for the smallest id in each cluster and all rows with a null id."""
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"), "duplicates")

    def filter_by_ids(ids: DataFrame, join_type: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select("doc_id")),
            docs["doc_id"] == ids["doc_id"],
            join_type,
        )

    deduplicated = filter_by_ids(
        duplicate_ids.filter("kept"), "left_semi"
    ).dropDuplicates(["doc_id"])
    return filter_by_ids(duplicate_ids, "left_anti").union(deduplicated)


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words
    sketch_size = similarity.sketch_size

    @arrow_udf("n_shingles bigint, fingerprint binary, sketch array<bigint>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return sketch_sets(shingle_sets(texts, shingle_words), sketch_size)

    return docs.select("doc_id", compute_sketches("text").alias("summary")).select(
        "doc_id", "summary.*"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, identified by its smallest ``doc_id``."""
    by_fingerprint = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint"
    )
    shared_cols = [any_value(name).alias(name) for name in ("n_shingles", "sketch")]
    return by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *shared_cols)


def _candidates(distinct_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that share enough sketch values with other sets, with their blocking keys in ``posted``.

    Uses prefix filtering: if two sketches share r values, the t rarest of those remain after dropping each sketch's
    r - t most frequent values. ``oddity`` is the number of values unique to a sketch.
    """

    @arrow_udf("array<bigint>")
    def compute_blocking_keys(
        shared_values: pa.Array, min_overlap: pa.Array
    ) -> pa.Array:
        return blocking_keys(shared_values, min_overlap.to_numpy())

    postings = distinct_sets.select("doc_id", explode("sketch").alias("value"))
    frequencies = (
        postings.groupBy("value").agg(count("*").alias("length")).filter("length > 1")
    )
    rarest_first = sort_array(collect_list(struct("length", "value")))["value"]
    shared_values = (
        postings.join(prepare_for_skew_join(frequencies), "value")
        .groupBy("doc_id")
        .agg(rarest_first.alias("shared"))
    )

    min_overlap = similarity.required_overlap(col("n_shingles"))
    candidates = distinct_sets.join(shared_values, "doc_id").filter(
        size("shared") >= min_overlap
    )
    return candidates.select(
        "doc_id",
        "n_shingles",
        (size("sketch") - size("shared")).alias("oddity"),
        # The upper 32 bits of each hash are enough to compare two sketches.
        transform("sketch", lambda value: shiftright(value, 32).cast("int")).alias(
            "sketch"
        ),
        array_distinct(compute_blocking_keys("shared", min_overlap)).alias("posted"),
    )


def _build_candidate_blocks(candidates: DataFrame) -> DataFrame:
    """Return the distinct ``(hub, doc_id)`` pairs from posting lists with more than one entry."""
    postings = candidates.select("doc_id", "oddity", explode("posted").alias("value"))
    representative = F.min(struct("oddity", "doc_id")).alias("hub")
    hubs = (
        postings.groupBy("value")
        .agg(representative, count("*").alias("length"))
        .filter("length > 1")
    )
    members = postings.join(prepare_for_skew_join(hubs), "value").select(
        col("hub.doc_id").alias("hub"), "hub.oddity", "doc_id"
    )
    return materialize(members.distinct(), "blocks")


def _filter_by_sketch_overlap(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose union sketch with another member of the block contains enough shared values.

    Large blocks are never collected into a single task. Their members are first compared with the hub, which resolves
    true duplicate clusters; only unresolved members are then compared with the whole block, tile by tile.
    """

    def is_likely_match(left: Column, right: Column) -> Column:
        shared_values = array_intersect(left["sketch"], right["sketch"])
        union_sketch = F.slice(
            sort_array(array_union(left["sketch"], right["sketch"])),
            1,
            similarity.sketch_size,
        )
        min_size, max_size = (
            func(left["n_shingles"], right["n_shingles"]) for func in (least, greatest)
        )
        return (
            (left["doc_id"] != right["doc_id"])
            & (100 * min_size >= similarity.percent * max_size)
            & (
                size(array_intersect(shared_values, union_sketch))
                >= similarity.required_overlap(max_size)
            )
        )

    with_block_size = members.join(
        prepare_for_skew_join(members.groupBy("hub").count()), "hub"
    )
    sketches = candidates.select("doc_id", "n_shingles", "sketch")
    member = struct("doc_id", "n_shingles", "sketch")
    with_sketches = materialize(
        with_block_size.join(sketches, "doc_id"), "sketched-members"
    )
    is_small = col("count") <= min(_SMALL_BLOCK_SIZE, similarity.tile_size)
    small_blocks = (
        with_sketches.filter(is_small)
        .groupBy("hub", "oddity")
        .agg(collect_list(member).alias("block"))
    )
    block_matches = F.filter(
        "block",
        lambda left: exists("block", lambda right: is_likely_match(left, right)),
    )
    matched = small_blocks.select("hub", "oddity", inline(block_matches)).drop("sketch")

    large_blocks = with_sketches.filter(~is_small)
    is_hub = col("doc_id") == col("hub")
    large_blocks = large_blocks.join(
        large_blocks.filter(is_hub).select("hub", member.alias("centre")), "hub"
    )
    large_blocks = large_blocks.withColumn(
        "settled", is_hub | is_likely_match(member, col("centre"))
    ).drop("centre", "count")
    large_blocks = materialize(large_blocks, "large-blocks")
    resolved_members = large_blocks.filter(col("settled") & ~is_hub)
    matched_hubs = large_blocks.filter(is_hub).join(
        resolved_members.select("hub").distinct(), "hub", "left_semi"
    )
    matched = matched.union(
        resolved_members.unionByName(matched_hubs).select(*matched.columns)
    )
    return materialize(
        matched.union(_match_unresolved_members(large_blocks, similarity)),
        "likely-members",
    )


def _match_unresolved_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return unresolved (not ``settled``) members with enough sketch overlap with another member of their block."""
    percent = similarity.percent
    columns = ["hub", "oddity", "doc_id", "n_shingles"]

    def filter_tile(tile: pa.Table) -> pa.Table:
        sizes, min_overlap = (
            tile[name].to_numpy() for name in ("n_shingles", "required")
        )
        tile = tile.filter(
            has_candidate_match(
                tile["sketch"].combine_chunks(), sizes, min_overlap, percent
            )
        )
        return tile.filter(pc.invert(tile["settled"])).select(columns)

    members = members.withColumn(
        "required", similarity.required_overlap(col("n_shingles"))
    )
    unresolved = members.filter("NOT settled")
    grid_shapes = _partition_counts(members, "parts", similarity).join(
        _partition_counts(unresolved, "stray_parts", similarity), "hub"
    )
    grid_shapes = materialize(grid_shapes, "shapes")
    row_replicas = _replicate_to_tiles(
        unresolved.join(grid_shapes, "hub"),
        _own_partition("stray_parts"),
        array_except(_all_partitions("parts"), _own_partition("parts")),
    )
    column_replicas = _replicate_to_tiles(
        members.join(grid_shapes, "hub"),
        _all_partitions("stray_parts"),
        _own_partition("parts"),
    )
    tiles = repartition_by_keys(
        row_replicas.union(column_replicas), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    return tiles.applyInArrow(
        filter_tile, members.select(*columns).schema.toNullable()
    ).distinct()


def _merge_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Merge each block into the lowest-``oddity`` block containing its hub; return ``(hub, doc_id, n_shingles, parts)``.

    One duplicate cluster's posting lists can have several hubs, so it would otherwise be verified once per hub.
    """
    best_hub = F.min(struct("oddity", "hub"))["hub"]
    hub_mapping = prepare_for_skew_join(
        members.groupBy("doc_id").agg(best_hub.alias("heir"))
    ).withColumnRenamed("doc_id", "hub")
    merged = members.join(hub_mapping, "hub", "left").select(
        coalesce("heir", "hub").alias("hub"), "doc_id", "n_shingles"
    )
    merged = materialize(merged.distinct(), "merged-blocks")
    return materialize(
        merged.join(_partition_counts(merged, "parts", similarity), "hub"), "parts"
    )


def _partition_counts(
    members: DataFrame, name: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return the number of partitions for each hub's members, weighting documents by shingle count."""
    total_weight = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT))
    n_partitions = least(ceil(total_weight / similarity.tile_size), count("*"))
    return prepare_for_skew_join(members.groupBy("hub").agg(n_partitions.alias(name)))


def _own_partition(n_partitions_col: str) -> Column:
    return array(pmod(xxhash64("doc_id"), col(n_partitions_col)))


def _all_partitions(n_partitions_col: str) -> Column:
    return sequence(lit(0), col(n_partitions_col) - 1)


def _replicate_to_tiles(members: DataFrame, rows: Column, columns: Column) -> DataFrame:
    """Replicate each member to every tile in the given ``rows`` and ``columns`` of its block's tile grid."""
    return members.withColumn("row", explode(rows)).withColumn(
        "column", explode(columns)
    )


def _verified_links(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect all near-duplicates within each block, verified by exact Jaccard similarity."""

    def assign_tiles(df: DataFrame, rows: Column, columns: Column) -> DataFrame:
        return _replicate_to_tiles(df, rows, columns).select("doc_id", *_TILE_KEY)

    target_partitions = when(
        col("doc_id") == col("hub"), _all_partitions("parts")
    ).otherwise(_own_partition("parts"))
    first_pass = _link_within_tiles(
        assign_tiles(members, array(lit(0)), target_partitions), docs, similarity
    )

    split_blocks = members.filter("parts > 1")
    unresolved = split_blocks.join(
        first_pass.filter("root = hub"), ["hub", "doc_id"], "left_anti"
    )
    partition_counts = _partition_counts(unresolved, "stray_parts", similarity)
    row_replicas = assign_tiles(
        unresolved.join(partition_counts, "hub"),
        _own_partition("stray_parts"),
        _all_partitions("parts"),
    )
    column_replicas = assign_tiles(
        split_blocks.join(partition_counts, "hub"),
        _all_partitions("stray_parts"),
        _own_partition("parts"),
    )
    second_pass = _link_within_tiles(
        materialize(row_replicas.union(column_replicas).distinct(), "seats"),
        docs,
        similarity,
    )
    return first_pass.union(second_pass).select("doc_id", "root")


def _link_within_tiles(
    assignments: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile into ``(hub, doc_id, root)`` rows; a cluster's root is the hub if present, else its smallest id."""
    shingle_words = similarity.shingle_words
    percent = similarity.percent

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.append_column("follows", pc.not_equal(tile["doc_id"], tile["hub"]))
        tile = tile.sort_by([("follows", "ascending"), ("doc_id", "ascending")])
        root_indices = cluster_by_jaccard(
            shingle_sets(tile["text"].combine_chunks(), shingle_words), percent
        )
        return pa.table(
            {
                "hub": tile["hub"],
                "doc_id": tile["doc_id"],
                "root": tile["doc_id"].take(root_indices),
            }
        )

    schema = assignments.select(
        "hub", "doc_id", col("doc_id").alias("root")
    ).schema.toNullable()
    tiles = repartition_by_keys(
        docs.join(broadcast_if_small(assignments), "doc_id"), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    return materialize(tiles.applyInArrow(cluster_tile, schema), "links")
