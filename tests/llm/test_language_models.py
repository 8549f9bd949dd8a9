import math
import random
from collections import Counter
from itertools import pairwise

import pytest
import regex
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    with_extra_columns,
    documents,
    labels,
    generate_text,
)
from tidemark.llm.cross_entropy import fit_cross_entropy_models, score_cross_entropy
from tidemark.llm.ngrams import fit_vocabulary
from tidemark.llm.toxicity import fit_toxicity_model

EDGE, OTHER = " edge", " other"

# Synthetic insults: two single words and a phrase whose words are non-toxic on their own.
INSULTS = ("grobnak", "Skreev!!", "go rot")


def tokens(text: str | None) -> list[str]:
    lowered = "".join(char.lower()[0] for char in text or "")
    return regex.findall(r"[\pL\pM\pN]+|[^\pL\pM\pN\x20\x09-\x0D]+", lowered)


def build_tokenizer(texts):
    """Return a tokenizer function and its vocabulary size.

    The tokenizer adds boundary markers and maps tokens seen fewer than twice in ``texts`` to the unknown token.
    """
    counts = Counter(token for text in texts for token in tokens(text))
    vocabulary = {token for token, count in counts.items() if count > 1}
    return (
        lambda text: [
            EDGE,
            *(token if token in vocabulary else OTHER for token in tokens(text)),
            EDGE,
        ],
        len(vocabulary) + 2,
    )


def mean_log_ratio(tokenize, text, model, baseline_model) -> float:
    bigrams = list(pairwise(tokenize(text)))
    return sum(
        math.log(model(*bigram) / baseline_model(*bigram)) for bigram in bigrams
    ) / len(bigrams)


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_tokens": 12}, {"max_broadcast_tokens": 0}]
)
def test_cross_entropy_matches_reference_models(spark, options):
    texts = EDGE_CASE_TEXTS | {
        n: generate_text(n, 60) + (" alpha beta" if n % 2 else " gamma, delta") * 3
        for n in range(10, 70)
    }
    target_texts = [
        text for doc_id, text in texts.items() if 10 < doc_id < 50 and doc_id % 2
    ]
    tokenize, vocab_size = build_tokenizer(target_texts)
    corpus_counts = Counter(
        bigram for text in texts.values() for bigram in pairwise(tokenize(text))
    )
    n_target_bigrams = sum(len(tokenize(text)) - 1 for text in target_texts)

    def build_model(counts: Counter):
        scale = n_target_bigrams / counts.total()
        context_totals = Counter()
        retained_totals = Counter()
        retained_counts = {
            bigram: count * scale
            for bigram, count in counts.items()
            if corpus_counts[bigram] > 1
        }
        for bigram, count in counts.items():
            context_totals[bigram[0]] += count * scale
            retained_totals[bigram[0]] += retained_counts.get(bigram, 0)

        def probability(context: str, token: str) -> float:
            backoff_mass = 500 + context_totals[context] - retained_totals[context]
            unigram_prob = (context_totals[token] + 1) / (n_target_bigrams + vocab_size)
            return (
                retained_counts.get((context, token), 0) + backoff_mass * unigram_prob
            ) / (500 + context_totals[context])

        assert sum(
            probability("alpha", token) for token in context_totals
        ) == pytest.approx(1)
        return probability

    reference_models = build_model(corpus_counts), build_model(
        Counter(bigram for text in target_texts for bigram in pairwise(tokenize(text)))
    )
    expected = {
        doc_id: mean_log_ratio(tokenize, text, *reference_models) / math.log(2)
        for doc_id, text in texts.items()
    }

    docs = with_extra_columns(documents(spark, texts), "ngram", "marked", "score")
    models = fit_cross_entropy_models(
        docs, when(col("doc_id").between(11, 49), col("doc_id") % 2 == 1), **options
    )
    scores = index_by_doc_id(score_cross_entropy(docs, models), "score")
    assert scores == pytest.approx(expected, abs=1e-6)
    assert sum(scores[n] for n in range(51, 70, 2)) < sum(
        scores[n] for n in range(50, 70, 2)
    )

    joined_log_ratios = index_by_doc_id(
        models.per_token(docs.union(docs), max_broadcast_bigrams=20), "log_ratio"
    )
    assert joined_log_ratios == pytest.approx(
        {doc_id: -score * math.log(2) for doc_id, score in scores.items()}, abs=1e-12
    )


@pytest.mark.parametrize("max_broadcast_bigrams", [5, 1_000_000])
def test_scores_rows_with_duplicate_or_null_ids_independently(
    spark, max_broadcast_bigrams
):
    texts = {n: generate_text(n, 20 + n) * 2 for n in range(4)} | {4: None}
    docs = documents(spark, texts)
    models = fit_cross_entropy_models(docs, col("doc_id") < 2)
    expected = index_by_doc_id(models.per_token(docs), "n_tokens", "log_ratio")

    rows = [(7, 0), (7, 0), (7, 2), (None, 1), (None, 3), (None, 4), (None, 4)]
    duplicate_id_docs = with_extra_columns(
        documents(spark, [(doc_id, texts[text_id]) for doc_id, text_id in rows]),
        "text_hash",
        "row",
    )
    scored = models.per_token(duplicate_id_docs, max_broadcast_bigrams).collect()
    assert Counter(map(tuple, scored)) == Counter(
        (doc_id, *expected[text_id]) for doc_id, text_id in rows
    )


def test_large_target_vocabulary_retains_all_repeated_tokens(spark):
    words = " ".join(f"w{n}" for n in range(60_000))
    docs = documents(
        spark, {1: words, 2: words, 3: "w1 " * 500, 4: "w0", 5: "w1", 6: "unseen"}
    )
    models = fit_cross_entropy_models(docs, col("doc_id") < 3)
    scores = index_by_doc_id(score_cross_entropy(docs, models), "score")
    assert models.tokens.count() == 60_002
    assert scores[4] < scores[6] < scores[5]


def test_join_and_broadcast_scores_match_on_unseen_and_duplicate_rows(spark):
    docs = documents(spark, {n: generate_text(n, 200) for n in range(6)})
    unseen_docs = documents(
        spark,
        [
            (7, generate_text(7, 90)),
            (7, generate_text(7, 90)),
            (7, generate_text(8, 90)),
            (None, "ba"),
            (None, None),
        ],
    )
    join_models, broadcast_models = (
        fit_cross_entropy_models(docs, col("doc_id") < 3, broadcast_limit)
        for broadcast_limit in (5, 1000)
    )
    assert len(join_models.vocabulary) <= 5 and len(
        join_models.vocabulary
    ) + join_models.rare.count() == len(broadcast_models.vocabulary)
    assert Counter(join_models.per_token(unseen_docs).collect()) == Counter(
        broadcast_models.per_token(unseen_docs).collect()
    )


def test_empty_target_gives_zero_scores(spark):
    docs = documents(spark, {1: "a b a b", None: "c", 3: None})
    assert index_by_doc_id(
        score_cross_entropy(docs, fit_cross_entropy_models(docs, lit(False))), "score"
    ) == {1: 0, None: 0, 3: 0}


def test_vocabulary_cutoff_does_not_split_frequency_ties(spark):
    docs = documents(spark, {1: "a a a A b b c c d"})
    assert [fit_vocabulary(docs, size).to_pylist() for size in (2, 3)] == [
        ["a"],
        ["a", "b", "c"],
    ]


def kneser_ney_models(texts: dict, labels_by_id: dict):
    """Return a tokenizer and the toxic and non-toxic models, each normalised by summing over the full vocabulary."""
    tokenize, _ = build_tokenizer(texts[doc_id] for doc_id in labels_by_id)
    padded = {doc_id: [EDGE, *tokenize(texts[doc_id])] for doc_id in labels_by_id}
    trigrams = {
        (labels_by_id[doc_id], *trigram)
        for doc_id, sequence in padded.items()
        for trigram in zip(sequence, sequence[1:], sequence[2:])
    }
    bigrams = Counter((toxic, context, token) for toxic, _, context, token in trigrams)
    unigrams = Counter((toxic, token) for toxic, _, token in bigrams)
    vocabulary = {token for _, token in unigrams}

    def estimate_toxic_rate(counts: Counter, key: tuple, prior: float) -> float:
        n_toxic = counts[1, *key]
        n_non_toxic = counts[0, *key]
        smoothed_rate = (n_toxic + prior) / (n_toxic + n_non_toxic + 1)
        g_statistic = 2 * sum(
            n * math.log(n / (n_toxic + n_non_toxic) / p)
            for n, p in ((n_toxic, prior), (n_non_toxic, 1 - prior))
            if n
        )
        return (
            smoothed_rate
            if g_statistic >= 15
            and not 1 / 3
            < smoothed_rate * (1 - prior) / (1 - smoothed_rate) / prior
            < 3
            else prior
        )

    base_rate = (
        sum(count for (toxic, _), count in unigrams.items() if toxic) + 0.5
    ) / (unigrams.total() + 1)
    unigram_rates = {
        token: estimate_toxic_rate(unigrams, (token,), base_rate)
        for token in vocabulary
    }
    successor_counts = Counter(context for context, _ in {key[1:] for key in bigrams})

    def build_model(class_weight):
        def mass(context: str, token: str) -> float:
            discounted_count = max(
                bigrams[0, context, token] + bigrams[1, context, token] - 0.75, 0
            )
            backoff = (
                0.75
                * successor_counts[context]
                * (unigrams[0, token] + unigrams[1, token])
                / unigrams.total()
            )
            return discounted_count * class_weight(
                estimate_toxic_rate(bigrams, (context, token), unigram_rates[token])
            ) + backoff * class_weight(unigram_rates[token])

        return lambda context, token: mass(context, token) / sum(
            mass(context, candidate) for candidate in vocabulary
        )

    return (
        tokenize,
        build_model(lambda toxic_rate: toxic_rate),
        build_model(lambda toxic_rate: 1 - toxic_rate),
    )


def test_detects_toxic_words_and_phrases_in_unseen_texts(spark):
    def make_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        words = [*generate_text(doc_id, 50).split(), "go", "rot"]
        words += [INSULTS[doc_id // 4 % 3]] * 3 * (doc_id % 4 == 0)
        return " ".join(rng.sample(words, len(words)))

    # One toxic text is heavily duplicated, which must not cause its non-toxic words to score as toxic.
    texts = {n: make_text(n) for n in range(100, 700)} | dict.fromkeys(
        range(1000, 1200), make_text(100)
    )
    labels_by_id = {
        n: int(n % 4 == 0 or n >= 1000) for n in texts if not 500 <= n < 700
    }
    docs = with_extra_columns(
        documents(spark, texts | EDGE_CASE_TEXTS), "toxic", "score"
    )
    model = fit_toxicity_model(docs, labels(spark, "toxic", labels_by_id))
    scored = index_by_doc_id(model.score(docs), "log_ratio", "score", "predicted")

    assert sum(scored[n][2] == (n % 4 == 0) for n in range(500, 700)) >= 198
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored.values()
    )
    assert (
        not any(scored[n][2] for n in EDGE_CASE_TEXTS)
        and scored[min(EDGE_CASE_TEXTS)][1] == 0
    )

    tokenize, *reference_models = kneser_ney_models(texts, labels_by_id)
    for doc_id in (500, 501, 504, 508):
        assert scored[doc_id][0] == pytest.approx(
            mean_log_ratio(tokenize, texts[doc_id], *reference_models), abs=1e-6
        )


@pytest.mark.parametrize(
    ("marks", "verdict"), [([(1, 1), (1, 1), (2, None)], 1), ([(1, 0), (None, 1)], 0)]
)
def test_model_trained_on_single_class_predicts_that_class(spark, marks, verdict):
    docs = documents(spark, {1: generate_text(1, 30), 2: generate_text(2, 30)})
    model = fit_toxicity_model(docs, labels(spark, "toxic", marks))
    assert index_by_doc_id(model.score(docs), "predicted") == {1: verdict, 2: verdict}
