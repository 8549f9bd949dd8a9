"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination, PII redaction and BPE.

Each stage takes ``(spark, docs, sf_dir)``, fits any rules or models on its input documents, and returns the columns of
``documents``; the last stage adds the token columns. Extra input columns are dropped to avoid name collisions. Nulls
in the metadata columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tidemark.llm.bpe import compile_lexicon
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.personal_data import learn_patterns, redact
from tidemark.llm.quality import apply_quality_rules, learn_quality_rules
from tidemark.llm.tables import select_known_columns, read_documents, read_table
from tidemark.sources.tables import write_table
from tidemark.sources.workspace import dropping_intermediates, resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    docs = select_known_columns(docs, "documents")
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping one row with the smallest id per group.

    Documents with no words are retained.
    """
    return drop_near_duplicates(select_known_columns(docs, "documents"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(
        select_known_columns(docs, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are retained, and null text stays null."""
    docs = select_known_columns(docs, "documents")
    return redact(docs, learn_patterns(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text to each row. Null text yields no tokens."""
    docs = select_known_columns(docs, "documents")
    encoded_df = compile_lexicon(docs).encode(docs, decoded=True)
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes a Parquet table to ``out_dir`` for the next stage to read."""
    output_dir = resolve_output_folder(spark, out_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with dropping_intermediates():
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
