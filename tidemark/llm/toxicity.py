"""Toxicity scoring with two interpolated Kneser-Ney bigram models: toxic and non-toxic (``ordinary``).

Both n-gram orders use continuation counts: the number of distinct tokens that precede an n-gram within a class.
Duplicate documents and repeated words therefore do not inflate them. For a class with share s of each pooled count n,

    P(w | v)  ~  (n(v, w) - D) * s(v, w)  +  D * followers(v) * n(w) * s(w) / total

An n-gram keeps its observed class share only if that share is statistically significant. Otherwise it backs off to the
lower order: a bigram uses the share of its last word, and a unigram that of the whole corpus. Rare n-grams, whose
counts are mostly noise, then have the same weight in both models and cancel out of the likelihood ratio.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, exp, lit, log, when

from tidemark.llm.frames import labelled_sample
from tidemark.llm.ngrams import (
    LikelihoodRatio,
    context,
    count_ngrams,
    fit_vocabulary,
    ngram_suffix,
)
from tidemark.sources.tables import write_table
from tidemark.sources.workspace import (
    dropping_intermediates,
    new_intermediate_path,
    materialize,
)

# Calibration target: the odds that a training text with the median margin gets for its own class.
_TYPICAL_ODDS = 99


@dataclass(frozen=True)
class SmoothingConfig:
    """Kneser-Ney smoothing parameters and significance thresholds.

    A class share is significant if it changes the backoff odds by a factor of at least ``min_odds_ratio``, with a
    G statistic of at least ``min_evidence``.
    """

    discount: float = 0.75
    min_evidence: float = 15.0
    min_odds_ratio: float = 3.0
    vocabulary_size: int = 250_000

    def toxic_share(self, backoff: Column) -> Column:
        """Return the toxic share of a row's ``toxic`` and ``ordinary`` counts, or ``backoff`` if not significant."""
        toxic = col("toxic")
        ordinary = col("ordinary")
        observed = (toxic + backoff) / (toxic + ordinary + 1)
        g_terms = [
            when(
                count > 0, count * log(count / ((toxic + ordinary) * expected))
            ).otherwise(0)
            for count, expected in ((toxic, backoff), (ordinary, 1 - backoff))
        ]
        meets_odds_ratio = F.abs(_log_odds(observed) - _log_odds(backoff)) >= math.log(
            self.min_odds_ratio
        )
        return when(
            meets_odds_ratio & (2 * sum(g_terms) >= self.min_evidence), observed
        ).otherwise(backoff)


@dataclass(frozen=True)
class ToxicityModel:
    """Likelihood ratio classifier with a per-token decision ``threshold`` and a logistic slope on each side of it."""

    ratio: LikelihoodRatio
    threshold: float
    slope_below: float
    slope_above: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, per-token ``log_ratio``, ``score`` in [0, 1], and ``predicted`` (0 or 1).

        Scores depend only on the text, and a text with no words scores 0. Every row is scored independently, even if
        its ``doc_id`` is duplicated or null.
        """
        margin = col("log_ratio") - self.threshold
        logistic = 1 / (
            1
            + exp(
                -margin * when(margin < 0, self.slope_below).otherwise(self.slope_above)
            )
        )
        scored = self.ratio.per_token(docs).withColumn(
            "score", when(col("n_tokens") > 1, logistic).otherwise(0.0)
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> ToxicityModel:
    """Fit the model on at most ``max_examples`` documents labelled 1 or 0 in ``labels.toxic``.

    With single-class training data, the model predicts that class for every text with words. With no training data,
    it predicts non-toxic.
    """
    model_dir = new_intermediate_path(docs.sparkSession, "toxicity")
    with dropping_intermediates():
        examples = materialize(
            labelled_sample(docs, labels, "toxic", max_examples), "examples"
        )
        ratio_model = _fit_likelihood_ratio(examples, smoothing, model_dir)
        # Keep one ratio per doc_id so that duplicate rows cannot push the collected result past ``max_examples``.
        log_ratios = (
            ratio_model.per_token(examples)
            .groupBy("doc_id")
            .agg(F.max("log_ratio").alias("log_ratio"))
        )
        scored = log_ratios.join(
            examples.select("doc_id", "label").distinct(), "doc_id"
        ).toArrow()
    return ToxicityModel(
        ratio_model,
        *_calibrate(scored["log_ratio"].to_numpy(), scored["label"].to_numpy()),
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _continuation_counts(
    ngrams: DataFrame, order: int, toxic_count: Column, ordinary_count: Column
) -> DataFrame:
    """Count the distinct tokens preceding each suffix of ``order`` tokens, per class and summed over both classes."""
    by_suffix = ngrams.groupBy(ngram_suffix("ngram", order).alias("ngram"))
    counts = by_suffix.agg(
        count_if(toxic_count > 0).alias("toxic"),
        count_if(ordinary_count > 0).alias("ordinary"),
    )
    return materialize(
        counts.withColumn("count", col("toxic") + col("ordinary")), "continuations"
    )


def _fit_likelihood_ratio(
    examples: DataFrame, smoothing: SmoothingConfig, model_dir: str
) -> LikelihoodRatio:
    vocabulary = fit_vocabulary(examples, smoothing.vocabulary_size)
    trigrams = count_ngrams(examples, vocabulary, col("label"), orders=(3,))
    bigrams = _continuation_counts(
        trigrams, 2, col("marked"), col("count") - col("marked")
    )
    unigrams = _continuation_counts(bigrams, 1, col("toxic"), col("ordinary"))

    toxic_count, total_count = (
        count or 0 for count in unigrams.agg(F.sum("toxic"), F.sum("count")).first()
    )
    unigrams = unigrams.select(
        col("ngram").alias("token"),
        (col("count") / total_count).alias("word_chance"),
        smoothing.toxic_share(lit((toxic_count + 0.5) / (total_count + 1))).alias(
            "word_share"
        ),
    )
    backoff_share = (
        unigrams.agg(F.sum(col("word_chance") * col("word_share"))).first()[0] or 0.5
    )

    # The unigram and context tables have one row per vocabulary token, so they are small enough to broadcast.
    bigrams = bigrams.join(
        broadcast(unigrams), ngram_suffix("ngram") == col("token")
    ).drop("token")
    bigrams = bigrams.withColumns(
        {"share": smoothing.toxic_share(col("word_share")), "token": context("ngram")}
    )
    discounted_count = col("count") - smoothing.discount
    backoff_mass = smoothing.discount * F.count("*")
    context_share = (
        F.sum(discounted_count * col("share")) + backoff_mass * backoff_share
    ) / F.sum("count")
    contexts = bigrams.groupBy("token").agg(
        backoff_mass.alias("spare"), context_share.alias("context_share")
    )
    token_weight = _log_odds(col("word_share")) - _log_odds(col("context_share"))
    tokens = write_table(
        unigrams.join(contexts, "token").withColumn("weight", token_weight),
        f"{model_dir}/tokens",
    )

    significant = bigrams.filter("share != word_share").join(
        broadcast(tokens.select("token", "spare")), "token"
    )
    backoff_count = col("spare") * col("word_chance")
    interpolated_share = (
        discounted_count * col("share") + backoff_count * col("word_share")
    ) / (discounted_count + backoff_count)
    lift = _log_odds(interpolated_share) - _log_odds(col("word_share"))
    bigram_weights = write_table(
        significant.select("ngram", "count", lift.alias("weight")),
        f"{model_dir}/bigrams",
    )
    return LikelihoodRatio(vocabulary, tokens.select("token", "weight"), bigram_weights)


def _calibrate(
    log_ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Return the threshold minimising training error and the slopes that map median margins to ``_TYPICAL_ODDS``."""
    if len(set(is_toxic)) < 2:
        return -1.0 if is_toxic.any() else 1.0, 1.0, 1.0
    unique_ratios, inverse = np.unique(log_ratios, return_inverse=True)
    extra_errors = np.cumsum([0, *np.bincount(inverse, np.where(is_toxic, 1, -1))])
    thresholds = [
        unique_ratios[0] - 1,
        *(unique_ratios[:-1] + unique_ratios[1:]) / 2,
        unique_ratios[-1] + 1,
    ]
    threshold = float(thresholds[extra_errors.argmin()])
    margins = (
        float(np.median(np.abs(log_ratios[class_mask] - threshold)))
        for class_mask in (~is_toxic, is_toxic)
    )
    return threshold, *(
        math.log(_TYPICAL_ODDS) / max(margin, 1e-9) for margin in margins
    )
