import random

from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    with_extra_columns,
    documents,
    labels,
    generate_text,
)
from tidemark.llm.decision_lists import Condition, DecisionList, learn_decision_list
from tidemark.llm.quality import (
    add_statistics,
    apply_quality_rules,
    learn_quality_rules,
)
from tidemark.session import create_small_dataframe


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a b a b ",
        "\n",
        "\r\n",
        "#<",
        "é\u00a0",
        generate_text(0, 8) + " ",
        generate_text(1, 7) + "\n",
    ]
    texts = EDGE_CASE_TEXTS | {
        100 + n: "".join(rng.choices(fragments, k=n // 4)) for n in range(200)
    }
    texts |= {1000 + n: "w " * n for n in (7, 8, 9, 19, 20)}
    expected = {
        doc_id: brute_force.quality_counts(text) for doc_id, text in texts.items()
    }
    stats_df = add_statistics(
        with_extra_columns(
            documents(spark, texts), "n_words", "base_failed", "repeat_share"
        )
    )
    assert index_by_doc_id(stats_df, *expected[0]) == {
        doc_id: tuple(counts.values()) for doc_id, counts in expected.items()
    }


def test_decision_list_recovers_true_rules_from_noisy_labels(spark):
    rng, rows = random.Random(0), []
    for i in range(6000):
        x, y, z, noise = (rng.random() for _ in range(4))
        true_label = (x > 0.7 and y < 0.4) or z > 0.9
        rows.append(
            (i, x, y, z, noise, true_label, true_label != (rng.random() < 0.03))
        )
    df = create_small_dataframe(
        spark,
        rows,
        "n int, x double, y double, z double, noise double, truth boolean, seen boolean",
    )

    features = ["x", "y", "z", "noise"]
    model = learn_decision_list(
        df.filter("n < 4000"), features, col("seen"), col("n") % 3 == 0
    )
    n_errors = (
        df.filter("n >= 4000")
        .filter(model.first_match().isNotNull() != col("truth"))
        .count()
    )
    assert n_errors < 30 and len(model.rules) <= 4
    assert [{condition.feature for condition in rule} for rule in model.rules[:2]] in (
        [{"z"}, {"x", "y"}],
        [{"x", "y"}, {"z"}],
    )


def test_returns_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 1.5),),
            (Condition("id", True, 0), Condition("id", False, 5)),
        )
    )
    matches = [row[0] for row in spark.range(3).select(rules.first_match()).collect()]
    assert matches == [None, "id > 0 AND id <= 5", "id > 1.5"]


def test_quality_rules_generalize_to_unlabelled_documents(spark):
    styles = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    texts = {n: styles[n % 4](generate_text(n, 40 + n)) for n in range(160)}
    label_rows = [(n, int(n % 4 < 2)) for n in range(80)] + [
        (0, 1),
        (81, None),
        (None, 0),
        (999, 0),
    ]
    docs = with_extra_columns(
        documents(spark, [*texts.items(), (0, texts[0]), (None, None)]),
        "kept",
        "quality",
    )
    result_df = apply_quality_rules(
        docs, learn_quality_rules(docs, labels(spark, "quality", label_rows))
    )
    assert (
        index_by_doc_id(result_df, "kept")
        == {n: n % 4 < 2 for n in texts} | {None: False}
        and result_df.count() == 162
    )
    assert (
        learn_quality_rules(docs, labels(spark, "quality", {0: 1, 1: 1}))
        == DecisionList()
    )


def test_quality_rules_compute_statistics_once_without_shuffle_or_udf(
    spark, small_tables, capsys
):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    apply_quality_rules(
        docs, DecisionList(((Condition("capital_share", True, 0.5),),))
    ).filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("zip_with") == 1 and not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow")
    )
