"""Predefined corpus jobs. Each applies one operator to a whole table and returns one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    nullifzero,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tidemark.llm.bpe import compile_lexicon
from tidemark.llm.cross_entropy import fit_cross_entropy_models, score_cross_entropy
from tidemark.llm.decontamination import add_benchmark_matches
from tidemark.llm.frames import broadcast_if_small
from tidemark.llm.identifiers import BASE_KINDS
from tidemark.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tidemark.llm.personal_data import add_pii_spans, learn_patterns
from tidemark.llm.quality import apply_quality_rules, learn_quality_rules
from tidemark.llm.sharding import assign_shards, uniform_layout, place
from tidemark.llm.tables import read_documents, read_table
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.toxicity import fit_toxicity_model
from tidemark.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tidemark.session import create_small_dataframe
from tidemark.sources.workspace import resolve_output_folder

END_OF_DOCUMENT = 1

# Per-site crawl rules as (host, path, verdict). These take precedence over UNWANTED_PATTERNS.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Blocklist of (host, path) patterns for gambling, adult, pharmacy, spam and tracking sites, and non-content pages.
UNWANTED_PATTERNS = (
    ("*^casino^*", ""),
    ("*^bets^*", ""),
    ("*^poker^*", ""),
    ("*^adult^*", ""),
    ("*^porn^*", ""),
    ("*^xxx^*", ""),
    ("*^pills^*", ""),
    ("*^spam^*", ""),
    ("*^ads^*", ""),
    ("*", "/wp-admin/"),
    ("*", "*/login^"),
    ("*", "*/checkout^"),
    ("*", "*^sessionid="),
)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document to a shard by id, and report what its assignment would be with one additional shard.

    The default 24 shards fill three regions. The next shard starts a fourth, so documents only move to the new shard.
    """
    layout = uniform_layout(n_shards)
    expanded_layout = uniform_layout(n_shards + 1)
    text_bytes = col("text").cast("binary")
    size = coalesce(length(text_bytes), lit(0)).cast("long") + 8
    docs = read_table(spark, data_dir, "documents")
    sharded = assign_shards(
        docs.select(
            "doc_id", size.alias("size"), crc32(text_bytes).alias("text_crc32")
        ),
        layout,
    )
    sharded = sharded.withColumns(
        {"law": lit("key"), "grown_shard": place("doc_id", expanded_layout)["shard"]}
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on two-word shingles, keeping each cluster's smallest id."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the fixed quality rules and the rules learned from ``labels.quality``."""
    docs = read_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus; lower is better."""
    positive_labels = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    docs = read_documents(spark, data_dir)
    models = fit_cross_entropy_models(
        docs.join(broadcast_if_small(positive_labels), "doc_id", "left"),
        col("quality") == 1,
    )
    return score_cross_entropy(docs, models)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and list the matches as item:start:end."""
    annotated = add_benchmark_matches(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    formatted_matches = _format_spans(col("matches"), "item_id")
    return annotated.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        formatted_matches.alias("matches"),
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all token ids to binary files, read them back, and return each document's offset and checksum."""
    tokens_dir = f"{resolve_output_folder(spark, out_dir, 'token-files')}/tokens"
    write_token_files(
        read_table(spark, data_dir, "documents"), tokens_dir, END_OF_DOCUMENT
    )
    stored_tokens = read_token_files(spark, tokens_dir, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching site ``rule``, falling back to a blocklist ``pattern``."""
    rules = [(*rule, 1) for rule in SITE_RULES] + [
        (*pattern, "block", 0) for pattern in UNWANTED_PATTERNS
    ]
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    evaluated = apply_url_rules(
        pages, create_small_dataframe(spark, rules, RULE_SCHEMA)
    )
    site_rule, pattern = (
        when(col("priority") == priority, col("rule")) for priority in (1, 0)
    )
    return evaluated.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's email, IP address, card and phone spans, and list all of its PII spans."""
    docs = read_documents(spark, data_dir)
    base_kinds = lit(list(BASE_KINDS))

    def add_sort_key(span: Column) -> Column:
        rank = coalesce(
            nullifzero(array_position(base_kinds, span["kind"])),
            lit(len(BASE_KINDS) + 1),
        )
        return struct(
            rank, *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    annotated = add_pii_spans(docs, learn_patterns(docs))
    return annotated.withColumn(
        "spans", sort_array(transform("spans", add_sort_key))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(filter_spans(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return (
        compile_lexicon(docs)
        .encode(docs, decoded=True)
        .select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. 20% of documents are ``held_out``: their labels are excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
