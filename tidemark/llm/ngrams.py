"""Shared n-gram model utilities: vocabulary fitting, exact corpus counts, and scoring against tables of any size.

Tokens are lowercased runs of letters and digits, or runs of other visible characters. Each text is padded with a
``BOUNDARY`` token on both sides. An n-gram is packed into a single integer using ``ID_BITS`` bits per token.

Only tokens in the broadcast vocabulary get these ids. The remaining rare tokens and their bigrams use negative hash
keys and are looked up with joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bround,
    coalesce,
    col,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.frames import find_frequency_cutoff, prepare_for_skew_join
from tidemark.llm.texts import sizes_to_offsets, hash_strings, split_words, worker_text
from tidemark.sources.workspace import dropping_intermediates, materialize

ID_BITS = 20
NO_TOKEN, BOUNDARY, UNKNOWN, _FIRST_ID = range(4)

# Weights are summed as integer multiples of this unit, so scores do not depend on summation order.
_FIXED_POINT_UNIT = 1e-7
_SIGN_BIT = -(1 << 63)


def ngram_suffix(ngram: Column | str, length: int = 1) -> Column:
    return pmod(ngram, lit(1 << ID_BITS * length))


def context(ngram: Column | str) -> Column:
    return shiftright(ngram, ID_BITS)


def ngram_key(prev_token: Column, token: Column) -> Column:
    """Return the bigram key, or the unigram key if ``prev_token`` is ``NO_TOKEN``. Either token may be rare."""
    packed = shiftleft(prev_token, ID_BITS).bitwiseOR(token)
    hashed = xxhash64(prev_token, token).bitwiseOR(_SIGN_BIT)
    return when(
        (prev_token == NO_TOKEN) | (least(prev_token, token) >= 0), packed
    ).otherwise(hashed)


@dropping_intermediates()
def fit_vocabulary(docs: DataFrame, size: int, min_count: int = 2) -> pa.Array:
    """Return up to ``size`` most frequent tokens seen at least ``min_count`` times. Others map to ``UNKNOWN``."""
    return split_vocabulary(docs, size, min_count)[0]


def split_vocabulary(
    docs: DataFrame, max_broadcast: int, min_count: int
) -> tuple[pa.Array, DataFrame | None]:
    """Split tokens seen at least ``min_count`` times into a broadcast vocabulary and rare ``token`` keys, if any."""
    if max_broadcast + _FIRST_ID > 1 << ID_BITS:
        raise ValueError(
            f"At most {(1 << ID_BITS) - _FIRST_ID} tokens can be broadcast."
        )

    @arrow_udf("bigint")
    def rare_key_udf(tokens: pa.Array) -> pa.Array:
        return _rare_keys(tokens)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            counts = words.expand(_tokenize(words.distinct)).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["token", "count"])

    partial_counts = docs.select(
        worker_text(docs.sparkSession).alias("text")
    ).mapInArrow(count_tokens, "token string, count bigint")
    counts = (
        partial_counts.groupBy("token")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    counts = materialize(counts, "tokens")
    is_common = col("count") > (cutoff := find_frequency_cutoff(counts, max_broadcast))
    common_tokens = (
        counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    rare_tokens = (
        counts.filter(~is_common).select(rare_key_udf("token").alias("token"))
        if cutoff
        else None
    )
    return common_tokens["token"].combine_chunks(), rare_tokens


def count_ngrams(
    docs: DataFrame, vocabulary: pa.Array, condition: Column, orders: tuple[int, ...]
) -> DataFrame:
    """Count each ``ngram`` of the given orders, overall (``count``) and where ``condition`` holds (``marked``)."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = _token_ids(batch["text"], broadcast_vocab.value)
            is_marked = np.repeat(
                batch["marked"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for order in orders:
                ngrams = pa.array(_ngrams(ids, order)).dictionary_encode()
                indices = ngrams.indices.to_numpy()
                n_distinct = len(ngrams.dictionary)
                counts = [
                    np.bincount(indices),
                    np.bincount(indices[is_marked], minlength=n_distinct),
                ]
                yield pa.record_batch(
                    [ngrams.dictionary, *counts], ["ngram", "count", "marked"]
                )

    texts = docs.select(
        worker_text(docs.sparkSession).alias("text"),
        coalesce(condition, lit(False)).alias("marked"),
    )
    partial_counts = texts.mapInArrow(
        count_per_batch, "ngram bigint, count bigint, marked bigint"
    )
    return partial_counts.groupBy("ngram").agg(
        F.sum("count").alias("count"), F.sum("marked").alias("marked")
    )


def rare_token_count_deltas(
    docs: DataFrame, vocabulary: pa.Array, rare_tokens: DataFrame
) -> DataFrame:
    """Return the unigram and bigram count deltas from extending ``vocabulary`` with ``rare_tokens``.

    Each rare token occurrence emits a ``change`` of -1 for the three n-grams ``(before, after)`` that counted it as
    ``UNKNOWN``, and +1 for their replacements. All columns of ``docs`` except ``text`` are passed through.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    passthrough = docs.drop("text")

    def find_oov_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = _token_ids(
                batch["text"], broadcast_vocab.value, hash_others=True
            )
            positions = np.flatnonzero(keys < 0)
            rows = batch.drop_columns("text").take(
                np.searchsorted(offsets, positions, side="right") - 1
            )
            token_cols = [
                keys[positions - 1],
                keys[positions],
                np.where(keys[positions + 1] < 0, UNKNOWN, keys[positions + 1]),
            ]
            yield pa.record_batch(
                [*rows.columns, *token_cols],
                [*rows.schema.names, "before", "token", "after"],
            )

    texts = docs.withColumn("text", worker_text(docs.sparkSession))
    occurrences = texts.mapInArrow(
        find_oov_tokens,
        f"{passthrough.schema.toDDL()}, before bigint, token bigint, after bigint",
    )
    prev_token, token, next_token = col("before"), col("token"), col("after")
    # Rare tokens are substituted left to right, so the previous token is already resolved and the next one is not.
    # A common previous token needs no lookup and would be a hot join key, so join on the current rare token instead.
    join_condition = when(prev_token < 0, prev_token).otherwise(token) == col("earlier")
    occurrences = occurrences.join(rare_tokens, "token", "left_semi").join(
        rare_tokens.select(token.alias("earlier")), join_condition, "left"
    )

    no_token = lit(NO_TOKEN).cast("long")
    unknown = lit(UNKNOWN).cast("long")
    prev_token = when(prev_token < 0, coalesce("earlier", unknown)).otherwise(
        prev_token
    )
    deltas = [
        struct(first.alias("before"), second.alias("after"), lit(delta).alias("change"))
        for current, delta in ((unknown, -1), (token, 1))
        for first, second in (
            (no_token, current),
            (prev_token, current),
            (current, next_token),
        )
    ]
    return occurrences.select(*passthrough.columns, inline(array(*deltas)))


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratio of two interpolated bigram models, expressed as a sum of weights over a text.

    In each model, log P(w | v) is the sum of log P(w), the log backoff mass of v, and a bigram term if the bigram is
    stored. Each token appears once as a target and once as a context, so ``tokens(token, weight)`` holds the first two
    terms. ``bigrams(ngram, count, weight)`` holds the third and grows with the corpus. ``rare(token)`` holds the keys
    of model tokens outside the broadcast ``vocabulary``.
    """

    vocabulary: pa.Array
    tokens: DataFrame
    bigrams: DataFrame
    rare: DataFrame | None = None

    def per_token(
        self, docs: DataFrame, max_broadcast_bigrams: int = 1_000_000
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens`` (including the end boundary) and ``log_ratio`` in nats per token.

        The most frequent bigrams are broadcast for a map-side lookup, which also keeps hot keys out of the join for
        the remaining bigrams. Each row is scored on its own text, even if its ``doc_id`` is duplicated or null.
        """
        units = bround(col("weight") / _FIXED_POINT_UNIT).cast("long").alias("units")
        is_common = col("count") > (
            cutoff := find_frequency_cutoff(self.bigrams, max_broadcast_bigrams)
        )
        common_bigrams = (
            self.bigrams.filter(is_common)
            .select("ngram", units)
            .toArrow()
            .combine_chunks()
        )
        tokens = self.tokens.filter("token >= 0").select("token", units).toArrow()
        token_units = np.zeros(len(self.vocabulary) + _FIRST_ID, np.int64)
        token_units[tokens["token"].to_numpy()] = tokens["units"].to_numpy()
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, token_units, common_bigrams, cutoff > 0)
        )

        @arrow_udf("n_tokens bigint, units bigint, others array<bigint>")
        def sum_weights_udf(texts: pa.Array) -> pa.Array:
            return _sum_known_weights(texts, *broadcast_model.value)

        key_cols = ("doc_id", "text_hash")
        docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        partial_sums = docs.select(
            *key_cols, sum_weights_udf(worker_text(docs.sparkSession)).alias("sums")
        )
        exploded = partial_sums.select(*key_cols, "sums.*").select(
            "*", posexplode_outer("others").alias("place", "ngram")
        )
        is_first = coalesce("place", lit(0)) == 0
        first_row_sums = [
            when(is_first, col(name)).alias(name) for name in ("n_tokens", "units")
        ]
        # To avoid skew, a text with no unresolved bigrams gets its own negative join key that matches nothing.
        join_key = coalesce(
            "ngram", xxhash64("doc_id").bitwiseOR(lit(-(1 << 62)))
        ).alias("ngram")
        rare_bigrams = self.bigrams.filter(~is_common & lit(cutoff > 0)).select(
            "ngram", units.alias("more")
        )
        terms = exploded.select(*key_cols, join_key, *first_row_sums).join(
            rare_bigrams, "ngram", "left"
        )
        if self.rare is not None:
            weights = self.bigrams.select("ngram", units).union(
                self.tokens.select("token", units)
            )
            deltas = rare_token_count_deltas(docs, self.vocabulary, self.rare)
            deltas = deltas.select(
                *key_cols,
                "change",
                ngram_key(col("before"), col("after")).alias("ngram"),
            )
            corrections = deltas.join(weights, "ngram").select(
                *key_cols, (col("change") * col("units")).alias("more")
            )
            terms = terms.unionByName(corrections, allowMissingColumns=True)

        total = F.sum("units") + coalesce(F.sum("more"), lit(0))
        by_doc = terms.filter("units IS NOT NULL OR more IS NOT NULL").groupBy(
            *key_cols
        )
        scores = by_doc.agg(
            F.max("n_tokens").alias("n_tokens"),
            (total / F.sum("n_tokens") * _FIXED_POINT_UNIT).alias("log_ratio"),
        )
        # Wrap the key in a struct to make the join null-safe.
        row_key = struct(*key_cols).alias("row")
        scores = prepare_for_skew_join(scores.select(row_key, "n_tokens", "log_ratio"))
        return docs.select("doc_id", row_key).join(scores, "row").drop("row")


def _tokenize(words: pa.Array) -> pa.ListArray:
    spaced = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", r" \0 ")
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(spaced))


def _rare_keys(tokens: pa.Array) -> pa.Array:
    return pa.array(hash_strings(tokens).view(np.int64) | _SIGN_BIT)


def _token_ids(
    texts: pa.Array, vocabulary: pa.Array, hash_others: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with ``BOUNDARY`` appended to each text, and the text offsets."""
    words = split_words(texts)
    tokens = _tokenize(words.distinct)
    ids = pc.add(pc.index_in(tokens.values, vocabulary), _FIRST_ID)
    ids = ids.fill_null(_rare_keys(tokens.values) if hash_others else UNKNOWN)
    ids_per_text = words.expand(pa.ListArray.from_arrays(tokens.offsets, ids))
    offsets = ids_per_text.offsets.to_numpy()
    return np.insert(
        ids_per_text.values.to_numpy(), offsets[1:], BOUNDARY
    ), offsets + np.arange(len(offsets))


def _ngrams(ids: np.ndarray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each token, left-padding each text with ``BOUNDARY``."""
    ngrams = ids.copy()
    is_padding = np.zeros(len(ids), bool)
    for lag in range(1, order):
        lagged_ids = np.roll(ids, lag)
        is_padding |= lagged_ids == BOUNDARY
        ngrams |= np.where(is_padding, BOUNDARY, lagged_ids) << ID_BITS * lag
    return ngrams


def _sum_known_weights(
    texts: pa.Array,
    vocabulary: pa.Array,
    token_units: np.ndarray,
    common_bigrams: pa.Table,
    has_rare_bigrams: bool,
) -> pa.StructArray:
    ids, offsets = _token_ids(texts, vocabulary)
    bigrams = _ngrams(ids, 2)
    bigram_units = common_bigrams["units"].take(
        pc.index_in(bigrams, common_bigrams["ngram"])
    )
    prefix_sums = sizes_to_offsets(
        token_units[ids] + bigram_units.fill_null(0).to_numpy()
    )[offsets]
    is_unresolved = bigram_units.is_null().to_numpy() & has_rare_bigrams
    unresolved = pa.ListArray.from_arrays(
        sizes_to_offsets(is_unresolved)[offsets], bigrams[is_unresolved]
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), np.diff(prefix_sums), unresolved],
        ["n_tokens", "units", "others"],
    )
