"""Small test corpora. All words, addresses and numbers are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.session import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def generate_text(seed, n_words: int) -> str:
    """Generate random words of one to four syllables, so that short words occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` random words with entries from the small ``SYLLABLES`` vocabulary."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(SYLLABLES)
    return " ".join(words)


EDGE_CASE_TEXTS = dict(
    enumerate(
        [
            None,
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "ONE",
            "Ärger ÄRGER ΣΑΣ İ ß e\u0301 \u0301x 漢字かな 😀 a\u00a0b\u2028c\x85d\x1ce \x00 \ufeff",
            "it's 12.5% <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> 'll",
            "x" * 3000,
            "same line\n" * 30,
            generate_text("long", 20_000),
        ],
        start=-3,
    )
)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame from a dict of texts by id, or from ``(doc_id, text)`` pairs to allow duplicate ids."""
    return create_small_dataframe(
        spark,
        list(texts.items() if isinstance(texts, dict) else texts),
        "doc_id bigint, text string",
    )


def labels(spark: SparkSession, label_column: str, values) -> DataFrame:
    pairs = list(values.items() if isinstance(values, dict) else values)
    return create_small_dataframe(spark, pairs, f"doc_id bigint, {label_column} int")


def with_extra_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add string columns, some of which are named to collide with an operator's output or intermediate columns."""
    default_columns = ("count", "value", "token", "label", "part", "a.b")
    return df.withColumns(dict.fromkeys([*default_columns, *columns], lit("mine")))


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dict keyed by ``doc_id``."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in df.select("doc_id", *columns).collect()
    }


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's id column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
