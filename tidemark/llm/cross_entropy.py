"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target bigram model is fitted on the target documents and a background model on the whole corpus. Both use the
target vocabulary and the same smoothing, and the background counts are scaled to the target's size, so neither
benefits from having more training text. Each model is

    P(w | v) = (c(v, w) + spare(v) * P(w)) / (c(v) + prior)

where the backoff mass ``spare(v)`` is the prior plus the counts of v's pruned rare bigrams, and P(w) is the add-one
smoothed unigram distribution. The background model memorises duplicated texts, which worsens their scores, so
deduplicate the corpus first.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, log1p

from tidemark.llm.frames import broadcast_if_small
from tidemark.llm.ngrams import (
    NO_TOKEN,
    LikelihoodRatio,
    context,
    count_ngrams,
    ngram_suffix,
    ngram_key,
    rare_token_count_deltas,
    split_vocabulary,
)
from tidemark.sources.workspace import materialize

_MODELS = ("target", "background")


def fit_cross_entropy_models(
    docs: DataFrame,
    is_target: Column,
    max_broadcast_tokens: int = 1_000_000,
    prior: float = 500.0,
    min_count: int = 2,
) -> LikelihoodRatio:
    """Fit both models using all rows of ``docs``, keeping bigrams that occur at least ``min_count`` times overall.

    The vocabulary is every token that occurs at least ``min_count`` times in the target documents. Tokens beyond the
    ``max_broadcast_tokens`` most frequent use a shuffle join, which gives the same result.

    A null ``is_target`` is treated as false. With no target documents, the two models are equal and every score is 0.
    """
    docs = docs.select("text", coalesce(is_target, lit(False)).alias("marked"))
    vocabulary, rare_tokens = split_vocabulary(
        docs.filter("marked"), max_broadcast_tokens, min_count
    )
    vocab_size = len(vocabulary)
    if rare_tokens is not None:
        rare_tokens = materialize(rare_tokens, "rare")
        vocab_size += rare_tokens.count()
    is_unigram = col("before") == NO_TOKEN
    counts = materialize(
        _count_unigrams_and_bigrams(docs, vocabulary, rare_tokens).filter(
            is_unigram | (col("count") >= min_count)
        ),
        "ngrams",
    )

    corpus_size, target_size = (
        n or 0
        for n in counts.filter(is_unigram).agg(F.sum("count"), F.sum("marked")).first()
    )
    scale = target_size / max(corpus_size, 1)
    counts = counts.withColumns(
        {"target": col("marked"), "background": col("count") * scale}
    )
    bigrams = counts.filter(~is_unigram)

    stored_counts = bigrams.groupBy(col("before").alias("after")).agg(
        *(F.sum(m).alias(f"{m}_stored") for m in _MODELS)
    )
    unigrams = (
        counts.filter(is_unigram)
        .join(stored_counts, "after", "left")
        .fillna(0)
        .select(
            col("after").alias("token"),
            *(
                ((col(m) + 1) / (target_size + vocab_size + 2)).alias(f"{m}_unigram")
                for m in _MODELS
            ),
            *(
                (col(m) + prior - col(f"{m}_stored")).alias(f"{m}_spare")
                for m in _MODELS
            ),
            *((col(m) + prior).alias(f"{m}_total") for m in _MODELS),
        )
    )
    unigrams = materialize(unigrams, "unigrams")

    backoff_mass = unigrams.select(
        col("token").alias("before"), *(f"{m}_spare" for m in _MODELS)
    )
    unigram_probs = unigrams.select(
        col("token").alias("after"), *(f"{m}_unigram" for m in _MODELS)
    )
    bigrams = bigrams.join(broadcast_if_small(backoff_mass), "before").join(
        broadcast_if_small(unigram_probs), "after"
    )

    def backoff_count(model: str) -> Column:
        return col(f"{model}_spare") * col(f"{model}_unigram")

    target_term, background_term = (
        log(backoff_count(m) / col(f"{m}_total")) for m in _MODELS
    )
    target_lift, background_lift = (log1p(col(m) / backoff_count(m)) for m in _MODELS)
    ngram = ngram_key(col("before"), col("after")).alias("ngram")
    return LikelihoodRatio(
        vocabulary,
        unigrams.select("token", (target_term - background_term).alias("weight")),
        materialize(
            bigrams.select(
                ngram, "count", (target_lift - background_lift).alias("weight")
            ),
            "bigrams",
        ),
        rare_tokens,
    )


def score_cross_entropy(docs: DataFrame, models: LikelihoodRatio) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score``: target minus background cross-entropy, in bits per token.

    Lower scores indicate text more similar to the target. An empty text is scored on its end boundary alone.
    Each row is scored independently, even if its ``doc_id`` is duplicated or null.
    """
    return models.per_token(docs).select(
        "doc_id", "n_tokens", (-col("log_ratio") / math.log(2)).alias("score")
    )


def _count_unigrams_and_bigrams(
    docs: DataFrame, vocabulary: pa.Array, rare_tokens: DataFrame | None
) -> DataFrame:
    """Count each unigram and bigram ``(before, after)`` in all documents (``count``) and in the target (``marked``)."""
    counts = count_ngrams(docs, vocabulary, col("marked"), orders=(1, 2))
    counts = counts.select(
        context("ngram").alias("before"),
        ngram_suffix("ngram").alias("after"),
        "count",
        "marked",
    )
    if rare_tokens is None:
        return counts
    deltas = rare_token_count_deltas(docs, vocabulary, rare_tokens)
    counts = counts.union(
        deltas.select(
            "before", "after", "change", col("change") * col("marked").cast("int")
        )
    )
    return counts.groupBy("before", "after").agg(
        F.sum("count").alias("count"), F.sum("marked").alias("marked")
    )
