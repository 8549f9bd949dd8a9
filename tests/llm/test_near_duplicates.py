import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    with_extra_columns,
    documents,
    replace_random_words,
    generate_text,
)
from tidemark.llm import near_duplicates
from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tidemark.llm.shingles import blocking_keys
from tidemark.session import create_small_dataframe


def make_near_duplicate_texts() -> dict:
    """Build a corpus with a large cluster and outliers, a transitive chain, shared boilerplate and near-threshold pairs."""
    original = generate_text("original", 150)
    boilerplate = generate_text("boilerplate", 60)
    texts = [replace_random_words(original, seed, seed % 14) for seed in range(150)]
    texts += [f"{boilerplate} {generate_text(seed, seed % 25)}" for seed in range(60)]
    chain = generate_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 120]) for start in range(0, 280, 10)]
    for size in (5, 20, 50, 65, 100, 500, 2000):
        for extra in (0, 1):
            words = [f"w{size}-{extra}-{i}" for i in range(size + 1 + extra)]
            texts += [" ".join(words), " ".join(words[: size * 4 // 5 + 1])]
    texts += [
        *EDGE_CASE_TEXTS.values(),
        *EDGE_CASE_TEXTS.values(),
        "ärger",
        "Ärger",
        "a b",
        "a\nB",
        "b a",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(2),
        SimilarityConfig(2, tile_size=12),
        SimilarityConfig(5, 60, tile_size=40),
    ],
)
def test_duplicate_groups_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicates(
        with_extra_columns(documents(spark, texts), "hub", "kept"), similarity
    )
    expected = brute_force.duplicate_groups(
        texts, similarity.shingle_words, similarity.percent
    )
    assert index_by_doc_id(result_df, "n_shingles", "component_id") == expected
    assert index_by_doc_id(result_df, "kept") == {
        doc_id: doc_id == component for doc_id, (_, component) in expected.items()
    }


def test_unrelated_texts_with_small_vocabulary_skip_verification(spark, monkeypatch):
    rng = random.Random(0)
    verified_ids = set()
    original_verify = near_duplicates._verified_links

    def verify_spy(members, *args):
        verified_ids.update(row.doc_id for row in members.collect())
        return original_verify(members, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    texts = {
        i: " | ".join(f"w{word}" for word in rng.sample(range(500), 60))
        for i in range(400)
    }
    texts |= {1000 + i: f"{texts[i]} | end" for i in range(390, 400)}
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(2, tile_size=20)
    )
    assert index_by_doc_id(result_df, "component_id") == {
        doc_id: doc_id % 1000 for doc_id in texts
    }
    assert len(verified_ids) < 100


@pytest.mark.parametrize("overlap", [1, 2, 3, 16, 17, 18, 34, 64])
def test_sketches_share_blocking_key_when_only_most_frequent_values_overlap(overlap):
    rng = random.Random(overlap)
    for _ in range(200):
        shared_values = [rng.getrandbits(63) for _ in range(overlap)]
        sketches = [
            [rng.getrandbits(63) for _ in range(rng.randint(0, 64 - overlap))]
            + shared_values
            for _ in "ab"
        ]
        left_keys, right_keys = blocking_keys(
            pa.array(sketches), np.array([overlap, rng.randint(1, overlap)])
        ).to_pylist()
        assert set(left_keys) & set(right_keys)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (9, text),
        (4, other_text),
        (None, other_text),
    ]
    docs = with_extra_columns(
        documents(spark, [*rows, (5, None), (6, None)]), "kept", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        4,
        5,
        6,
        None,
    ]


def test_connected_components_handles_long_path_and_high_degree_node(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 100),
        (600, 600),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: component for node, component in expected.items() if node != component
    }


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
