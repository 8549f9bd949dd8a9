"""Quality filtering: two fixed rules, followed by a decision list learned from labelled text statistics.

All statistics and rules are row-level Spark expressions, so filtering a corpus takes a single scan with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tidemark.llm.decision_lists import DecisionList, learn_decision_list
from tidemark.llm.frames import labelled_sample
from tidemark.llm.texts import WORD

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Count distinct words in windows of this size, because the type-token ratio of a whole text falls with its length.
DIVERSITY_WINDOW = 50

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_non_letters",
)

# Features for the learned rules, as (numerator, denominator) pairs of counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS``, ``RATIOS`` and ``base_failed`` columns. A text with no words gets zeros and fails.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    an eight-word window that occurs at least twice in the text.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(doc_words: Column, doc_lines: Column) -> Column:
        counts = {
            "n_words": size(doc_words),
            "word_chars": F.length(concat_ws("", doc_words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(doc_lines) - size(array_distinct(doc_lines)),
            "n_repeat_words": _count_repeated_words(doc_words),
            "n_lines": size(doc_lines),
            "n_distinct_words": _count_distinct_words(doc_words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    # A generator stops the optimiser from inlining the whole expression into every downstream filter on its results.
    with_counts = docs.drop(*COUNTS).select(
        "*", inline(zip_with(array(words), array(lines), compute_counts))
    )
    ratios = {
        name: coalesce(try_divide(*operands), lit(0.0))
        for name, operands in RATIOS.items()
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_counts.withColumns(
        ratios | {"base_failed": (col("n_words") < MIN_WORDS) | too_repetitive}
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> DecisionList:
    """Learn rejection rules from ``labels.quality`` (0 is low quality) for documents that pass the fixed rules.

    At most ``max_examples`` labelled documents are used. Without low-quality examples, the rules reject nothing.
    """
    examples = add_statistics(
        labelled_sample(docs, labels, "quality", max_examples)
    ).filter("NOT base_failed")
    in_pruning_set = pmod(xxhash64("doc_id"), 3) == 0
    return learn_decision_list(
        examples, list(RATIOS), target=~col("label"), for_pruning=in_pruning_set
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, ``rejected_by`` (the first matching learned rule) and ``kept`` to each row."""
    evaluated = add_statistics(docs).withColumn("rejected_by", rules.first_match())
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated for every element."""
    return transform(array(value), body)[0]


def _count_distinct_words(words: Column) -> Column:
    def add_window_count(acc: Column, start: Column) -> Column:
        return acc + size(array_distinct(F.slice(words, start, DIVERSITY_WINDOW)))

    return aggregate(
        sequence(lit(1), size(words) + 1, lit(DIVERSITY_WINDOW)),
        lit(0),
        add_window_count,
    )


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )

    def compute_coverage(doc_windows: Column) -> Column:
        indexed = transform(
            doc_windows,
            lambda window, start: struct(window.alias("words"), start.alias("start")),
        )
        duplicate_starts = _let(sort_array(indexed), _duplicate_window_starts)
        has_duplicates = size(array_distinct(doc_windows)) < size(doc_windows)
        return when(
            has_duplicates, _let(duplicate_starts, _count_covered_words)
        ).otherwise(0)

    return when(size(words) > REPEAT_WINDOW, _let(windows, compute_coverage)).otherwise(
        0
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["words"].isin(
            get(windows, index - 1)["words"], get(windows, index + 1)["words"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts`` (sorted ascending), counting overlaps once."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
