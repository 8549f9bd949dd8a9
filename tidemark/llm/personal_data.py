"""PII detection using known formats and bootstrapped context patterns (Brin, 1998; Riloff and Jones, 1999).

The seeds are addresses, card numbers, phone numbers and secrets in known formats. Together with all other
identifier-like tokens, they form a bipartite graph of instances and the lexical patterns they occur in. A pattern is
trusted if most of its distinct instances are of one kind. Its remaining instances are then labelled with that kind and
propagate their confidence to other patterns. The graph stores only hashes of identifiers, never the raw values.

Names, handles and other words are also instances. A pattern is trusted for words only if it meets the confidence
threshold after counting every word in its slot, so contexts that also match ordinary prose do not mask any words.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.frames import (
    add_block_matches,
    collect_in_blocks,
    temp_column_name,
    prepare_for_skew_join,
)
from tidemark.llm.identifiers import (
    PREFILTER_PATTERN,
    WORD_FORM,
    ContextMatcher,
    Span,
    FingerprintMatcher,
    find_candidate_spans,
    fingerprint,
    find_known_spans,
    mask_spans,
    mentions,
)
from tidemark.llm.texts import cache_per_worker, worker_text
from tidemark.sources.tables import write_table
from tidemark.sources.workspace import (
    dropping_intermediates,
    new_intermediate_path,
    materialize,
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"
_FINGERPRINT_ARROW_TYPE = pa.struct(
    {"head": pa.int64(), "length": pa.int64(), "hash": pa.int64()}
)
_BLOCK_ROWS = 500_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern bootstrapping parameters.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind, divided by
    ``n_instances + doubt``, where ``doubt`` is a smoothing term.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    doubt: float = 2.0


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Learn a corpus's trusted patterns: ``context``, ``form``, ``kind``, ``confidence`` and ``n_instances``.

    ``seeds(value, kind)`` supplies additional known identifiers of any kind; rows containing nulls are ignored. Each
    instance counts once per pattern, so duplicate rows and documents add no support.
    """
    output_path = new_intermediate_path(docs.sparkSession, "patterns")
    with dropping_intermediates():
        graph = materialize(_build_pattern_graph(docs), "mentions")
        seed_labels = graph.select("instance", "kind").dropna()
        edges = graph.drop("kind")
        word_graph = _WordGraph(docs)
        if seeds is not None:
            seeds = seeds.select(col("value").cast("string"), "kind").dropna()
            seed_labels = seed_labels.union(seeds.select(xxhash64("value"), "kind"))
            word_graph.add(
                FingerprintMatcher,
                seeds.select(_fingerprint("value")).select("fingerprint.*"),
            )
        seed_labels = seed_labels.withColumn("confidence", lit(1.0))

        def select_patterns(labels: DataFrame) -> DataFrame:
            return _trusted_patterns(edges, labels, config).union(
                word_graph.trusted_patterns(edges, labels, config)
            )

        patterns = select_patterns(seed_labels)
        for _ in range(config.iterations - 1):
            inferred_labels = edges.join(patterns, ["context", "form"]).select(
                *seed_labels.columns
            )
            matched_words = word_graph.edges.join(patterns, ["context", "form"])
            word_graph.add(FingerprintMatcher, matched_words.select("fingerprint.*"))
            prev_count, patterns = patterns.count(), select_patterns(
                seed_labels.union(inferred_labels).union(
                    matched_words.select(*seed_labels.columns)
                )
            )
            if patterns.count() == prev_count:
                break
        return write_table(patterns, output_path)


def add_pii_spans(
    docs: DataFrame,
    patterns: DataFrame,
    block_rows: int = _BLOCK_ROWS,
    output_col: str = "spans",
) -> DataFrame:
    """Add ``output_col``, an array of PII spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Known formats have the kinds email, ip, card, phone and secret. Spans detected only by a learned pattern have their
    kind prefixed with "likely_". Patterns are broadcast in blocks of at most ``block_rows`` rows.
    """
    return add_block_matches(
        docs,
        output_col,
        _pattern_blocks(patterns, block_rows),
        partial(_find_spans, docs.sparkSession),
    )


def redact(
    docs: DataFrame, patterns: DataFrame, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as "[EMAIL]". Nulls and texts without PII are unchanged."""
    spark = docs.sparkSession
    blocks = _pattern_blocks(patterns, block_rows)
    spans_col = temp_column_name("spans")
    # Apply the first block inside the masking UDF, so that a task needs only one Python worker.
    get_finder = cache_per_worker(
        spark, _build_span_finder, first_block := next(blocks)
    )
    docs = add_block_matches(
        docs.withColumn(spans_col, array().cast(_SPANS_DDL)),
        spans_col,
        blocks,
        partial(_find_spans, spark),
    )

    @arrow_udf("string")
    def mask_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            text
            and mask_spans(
                text, [*get_finder()(text), *(Span(**span) for span in existing_spans)]
            )
            for text, existing_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(results, pa.string())

    return docs.withColumn(
        "text",
        coalesce(mask_udf(_prefiltered_text(spark, first_block), spans_col), "text"),
    ).drop(spans_col)


class _WordGraph:
    """Graph edges for word instances. Every word is an instance, so only relevant edges are extracted, on demand."""

    def __init__(self, docs: DataFrame):
        self._texts = docs.select(worker_text(docs.sparkSession).alias("text"))
        self._searched: dict[type, DataFrame] = {}
        self.edges = self._scan(self._texts.limit(0), partial(ContextMatcher, ()))

    def add(
        self,
        matcher_cls: type[ContextMatcher | FingerprintMatcher],
        search_keys: DataFrame,
    ) -> None:
        """Add edges for the contexts or fingerprints in ``search_keys``, skipping those already searched for."""
        searched_keys = self._searched.get(matcher_cls, search_keys.limit(0))
        new_keys = materialize(search_keys.subtract(searched_keys), "wanted")
        self._searched[matcher_cls] = searched_keys.union(new_keys)
        for block in filter(len, collect_in_blocks(new_keys, lit(1), _BLOCK_ROWS)):
            get_matcher = cache_per_worker(
                new_keys.sparkSession, matcher_cls, *block.to_pydict().values()
            )
            self.edges = self.edges.union(
                materialize(self._scan(self._texts, get_matcher).distinct(), "words")
            )

    def trusted_patterns(
        self, identifier_edges: DataFrame, labels: DataFrame, config: BootstrapConfig
    ) -> DataFrame:
        """Return the patterns trusted for words. Identifiers that contain letters also count as support."""
        identifier_edges = identifier_edges.replace("mixed", WORD_FORM, "form")

        def select_patterns() -> DataFrame:
            edges = identifier_edges.union(
                self.edges.select(*identifier_edges.columns)
            ).distinct()
            return _trusted_patterns(edges, labels, config).filter(
                col("form") == WORD_FORM
            )

        # Words not yet in the graph are unlabelled, so adding them can only lower a pattern's confidence.
        candidates = select_patterns()
        prev_edges = self.edges
        self.add(ContextMatcher, candidates.select("context"))
        return candidates if self.edges is prev_edges else select_patterns()

    @staticmethod
    def _scan(
        texts: DataFrame, get_matcher: Callable[[], ContextMatcher | FingerprintMatcher]
    ) -> DataFrame:
        def extract_edges(text: str) -> Iterator[tuple]:
            for (_, start, end), form, contexts in get_matcher().find(text):
                yield from ((context, form, text[start:end]) for context in contexts)

        matches = _distinct_per_batch(
            texts, extract_edges, ["context", "form", "value"]
        )
        return matches.select(
            "context",
            "form",
            xxhash64("value").alias("instance"),
            _fingerprint("value"),
        )


def _fingerprint(input_col: str) -> Column:
    @arrow_udf("head bigint, length bigint, hash bigint")
    def fingerprint_udf(values: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint, values.to_pylist()), _FINGERPRINT_ARROW_TYPE)

    return fingerprint_udf(make_valid_utf8(coalesce(input_col, lit("")))).alias(
        "fingerprint"
    )


def _distinct_per_batch(
    texts: DataFrame,
    extract_rows: Callable[[str], Iterable[tuple]],
    output_cols: list[str],
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := {
                row for text in batch["text"].to_pylist() for row in extract_rows(text)
            }:
                yield pa.record_batch(
                    [pa.array(column, pa.string()) for column in zip(*rows)],
                    output_cols,
                )

    return texts.mapInArrow(
        process_batches, ", ".join(f"{name} string" for name in output_cols)
    )


def _pattern_blocks(patterns: DataFrame, block_rows: int) -> Iterator[pa.Table]:
    return collect_in_blocks(
        patterns.select("context", "form", "kind").distinct(), lit(1), block_rows
    )


def _prefiltered_text(spark: SparkSession, patterns: pa.Table) -> Column:
    if WORD_FORM in patterns["form"].unique().to_pylist():
        return when(col("text").isNotNull(), worker_text(spark))
    return when(col("text").rlike(PREFILTER_PATTERN), worker_text(spark))


def _find_spans(spark: SparkSession, patterns: pa.Table) -> Column:
    get_finder = cache_per_worker(spark, _build_span_finder, patterns)

    @arrow_udf(_SPANS_DDL)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_finder()(text) if text else [] for text in texts.to_pylist()],
            _SPANS_ARROW_TYPE,
        )

    return find_spans_udf(_prefiltered_text(spark, patterns))


def _build_pattern_graph(docs: DataFrame) -> DataFrame:
    """Return the distinct ``(context, form, instance)`` edges, with ``kind`` set for instances in a known format."""

    def extract_edges(text: str) -> Iterator[tuple]:
        known = find_known_spans(text)
        for (kind, start, end), form, contexts in mentions(
            text, [*known, *find_candidate_spans(text, known)]
        ):
            yield from ((context, form, text[start:end], kind) for context in contexts)

    texts = docs.filter(col("text").rlike(PREFILTER_PATTERN)).select(
        worker_text(docs.sparkSession).alias("text")
    )
    edges = _distinct_per_batch(
        texts, extract_edges, ["context", "form", "value", "kind"]
    )
    return edges.groupBy("context", "form", xxhash64("value").alias("instance")).agg(
        F.max("kind").alias("kind")
    )


def _trusted_patterns(
    edges: DataFrame, labels: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet the confidence threshold.

    Patterns are scored using each instance's highest-confidence row in ``labels(instance, kind, confidence)``.
    """
    best_labels = prepare_for_skew_join(
        labels.groupBy("instance").agg(
            F.max(struct("confidence", "kind")).alias("belief")
        )
    )
    by_kind = edges.join(best_labels, "instance").groupBy(
        "context", "form", col("belief.kind").alias("kind")
    )
    # Decimal sums are order-independent, which keeps results deterministic for patterns at the threshold.
    support = by_kind.agg(
        F.sum(col("belief.confidence").cast("decimal(7, 6)"))
        .cast("double")
        .alias("support")
    )
    instance_counts = edges.groupBy("context").agg(count("*").alias("n_instances"))

    confidence = (col("support") / (col("n_instances") + config.doubt)).alias(
        "confidence"
    )
    scored = support.join(instance_counts, "context").select(
        "context", "form", "kind", confidence, "n_instances"
    )
    return materialize(
        scored.filter(col("confidence") >= config.min_confidence), "patterns"
    )


def _build_span_finder(patterns: pa.Table) -> Callable[[str], list[Span]]:
    kinds = defaultdict(list)
    for context, form, kind in zip(*patterns.to_pydict().values()):
        kinds[context, form].append(f"likely_{kind}")
    return partial(
        _all_spans,
        kinds=kinds,
        slots=ContextMatcher(context for context, form in kinds if form == WORD_FORM),
    )


def _all_spans(
    text: str, kinds: dict[tuple[str, str], list[str]], slots: ContextMatcher
) -> list[Span]:
    known, candidates = [], []
    if re.search(PREFILTER_PATTERN, text):
        candidates = find_candidate_spans(text, known := find_known_spans(text))
    inferred = {
        span._replace(kind=kind)
        for span, form, contexts in [*mentions(text, candidates), *slots.find(text)]
        for context in contexts
        for kind in kinds.get((context, form), ())
    }
    return [*known, *inferred]
