import random

import pyarrow as pa
import pytest

from tests.llm.brute_force import substring_edit_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    with_extra_columns,
    documents,
    generate_text,
)
from tidemark.llm import qgrams
from tidemark.llm.decontamination import add_benchmark_matches, drop_contaminated
from tidemark.llm.qgrams import BenchmarkIndex, MatchTolerance
from tidemark.session import create_small_dataframe


def add_typos(text: str, rng: random.Random, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("stride", [1, 7])
@pytest.mark.parametrize("hits_at_once", [30, 100_000])
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, hits_at_once, stride):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    tolerance = MatchTolerance(window=24, max_edits=3, q=5, stride=stride)

    def random_letters(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    items = [random_letters(length) for length in (6, 9, 15, 23, 24, 25, 50)] + [
        "ab" * 20
    ]
    texts = [
        random_letters(rng.choice([0, 12]))
        + add_typos(item, rng, n_edits)
        + random_letters(rng.choice([0, 12]))
        for item in items
        for n_edits in (0, 1, 2, 3, 3, 4, 4, 5)
    ]
    texts += [items[4][:12], items[4][12:], "", "ab" * 60]

    matches_per_text = (
        BenchmarkIndex(
            pa.table({"item_id": range(len(items)), "text": items}), tolerance
        )
        .find(texts)
        .to_pylist()
    )
    for text, matches in zip(texts, matches_per_text):
        for item_id, item in enumerate(items):
            last_start = max(len(item) - 24, 0)
            min_edits = min(
                substring_edit_distance(item[start : start + 24], text)
                for start in [*range(0, last_start, stride), last_start]
            )
            actual_edits = sorted(
                match["edits"] for match in matches if match["item_id"] == item_id
            )
            assert actual_edits[:1] == [min_edits] * (
                min_edits <= tolerance.edits_for(min(len(item), 24))
            ), (text, item)
        assert all(0 <= match["start"] < match["end"] <= len(text) for match in matches)


def test_excerpt_matches_up_to_max_edits_at_every_offset():
    item = "".join(random.Random(0).choices("abcdefghij", k=120))
    index = BenchmarkIndex(pa.table({"item_id": [0], "text": [item]}), MatchTolerance())
    for n_edits, expected in ((5, [5]), (6, [])):
        # Synthetic excerpts with substitutions spaced ten characters apart.
        edit_positions = range(5, 10 * n_edits, 10)
        texts = [
            "".join(
                "x" if pos in edit_positions else item[start + pos] for pos in range(64)
            )
            for start in range(57)
        ]
        assert [
            [match["edits"] for match in matches]
            for matches in index.find(texts).to_pylist()
        ] == [expected] * 57


@pytest.mark.parametrize("block_chars", [700, 1_000_000])
def test_locates_passages_ignoring_case_and_whitespace(spark, block_chars):
    items = [(n, generate_text(f"item {n}", 40)) for n in range(4)]
    reformatted_item = items[1][1].upper().replace(" ", "!!\n ")
    texts = EDGE_CASE_TEXTS | {
        20: f"😀 é: {items[0][1]}.",
        21: f"{generate_text(1, 30_000)} <{reformatted_item}>",
        22: add_typos(items[2][1], random.Random(0), 6),
        23: f"{generate_text(2, 20)} {items[3][1][50:130]} {generate_text(3, 20)}",
        24: f"{generate_text(4, 20)} {items[3][1][50:90]} {generate_text(5, 20)}",
    }
    benchmark = create_small_dataframe(
        spark,
        [*items, items[0], (8, None), (9, "one"), (None, "")],
        "item_id int, text string",
    )
    docs = with_extra_columns(documents(spark, texts), "matches", "item_id")
    matches_by_id = index_by_doc_id(
        add_benchmark_matches(docs, benchmark, block_chars=block_chars), "matches"
    )

    assert {
        (doc_id, match.item_id)
        for doc_id, matches in matches_by_id.items()
        for match in matches
    } == {(20, 0), (21, 1), (22, 2), (23, 3)}
    assert [
        texts[doc_id][match.start : match.end]
        for doc_id in (20, 21)
        for match in matches_by_id[doc_id]
    ] == [items[0][1], reformatted_item]


def test_drops_only_contaminated_rows(spark):
    item = generate_text("item", 30)
    docs = with_extra_columns(
        documents(
            spark, [(1, item), (1, item), (2, None), (None, "fine"), (None, "fine")]
        ),
        "matches",
    )
    clean_df = drop_contaminated(
        docs,
        create_small_dataframe(spark, [(None, item)], "item_id bigint, text string"),
    )
    assert clean_df.columns == docs.columns
    assert sorted((row.text for row in clean_df.collect()), key=str) == [
        None,
        "fine",
        "fine",
    ]
    assert (
        drop_contaminated(
            docs, create_small_dataframe(spark, [], "item_id bigint, text string")
        ).count()
        == 5
    )


def test_rejects_tolerance_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError, match="window"):
        MatchTolerance(window=40)
